-- Every play event with every catalogue record that matches it, and whether the pair fits the fact table.
SELECT e.id AS event_id, s.id AS song_row_id, e.ts AS start_time,
       CASE WHEN regexp_full_match(e.userid, ' *[+-]?[0-9]+ *') THEN TRY_CAST(e.userid AS INTEGER) END AS user_id,
       e.level, s.song_id, s.artist_id,
       CASE WHEN regexp_full_match(e.sessionid, ' *[+-]?[0-9]+ *')
            THEN TRY_CAST(e.sessionid AS INTEGER) END AS session_id,
       e.location, e.useragent AS user_agent,
       coalesce(e.ts IS NOT NULL AND user_id IS NOT NULL AND (e.sessionid IS NULL OR session_id IS NOT NULL)
                AND coalesce(strlen(e.level), 0) <= 4 AND strlen(s.song_id) <= 18 AND strlen(s.artist_id) <= 18,
                false) AS fits
FROM event_staging e
JOIN song_staging s ON rtrim(e.song, ' ') = rtrim(s.title, ' ') AND rtrim(e.artist, ' ') = rtrim(s.artist_name, ' ')
WHERE e.page = 'NextSong'
