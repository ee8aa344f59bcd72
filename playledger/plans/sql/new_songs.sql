-- The staged rows of the new catalogue files, without their generated id.
-- uses: accepted_records
SELECT file_path, t['song_id'] AS song_id, n['num_songs']::INTEGER AS num_songs, t['title'] AS title,
       t['artist_name'] AS artist_name, round(n['artist_latitude'], 5)::DECIMAL(18, 5) AS artist_latitude,
       n['year']::INTEGER AS year, round(n['duration'], 5)::DECIMAL(18, 5) AS duration, t['artist_id'] AS artist_id,
       round(n['artist_longitude'], 5)::DECIMAL(18, 5) AS artist_longitude, t['artist_location'] AS artist_location
FROM accepted_records
WHERE source = 'songs'
