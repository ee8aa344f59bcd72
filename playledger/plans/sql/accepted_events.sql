-- The accepted lines of both kinds of log as staging rows.
-- uses: accepted_records
SELECT source, file_path, line_number, t['artist'] AS artist, t['auth'] AS auth, t['firstname'] AS firstname,
       t['gender'] AS gender, n['iteminsession']::INTEGER AS iteminsession, t['lastname'] AS lastname,
       round(n['length'], 5)::DECIMAL(18, 5) AS length, t['level'] AS level, t['location'] AS location,
       t['method'] AS method, t['page'] AS page, round(n['registration'])::DECIMAL(18, 0) AS registration,
       t['sessionid'] AS sessionid, t['song'] AS song, t['status'] AS status, epoch_ms(n['ts']::BIGINT) AS ts,
       t['useragent'] AS useragent, t['userid'] AS userid
FROM accepted_records
WHERE source <> 'songs'
