-- Repeated primary keys and orphan foreign keys of the star.
-- uses: songplays, users, songs, artists, time
WITH defined AS (
    SELECT 'users' AS table_name, 'user_id' AS column_name, user_id::VARCHAR AS key_value FROM users
    UNION ALL SELECT 'songs', 'song_id', song_id FROM songs
    UNION ALL SELECT 'artists', 'artist_id', artist_id FROM artists
    UNION ALL SELECT 'time', 'start_time', start_time::VARCHAR FROM "time"),
used AS (
    SELECT 'user_id' AS column_name, user_id::VARCHAR AS key_value FROM songplays
    UNION ALL SELECT 'song_id', song_id FROM songplays
    UNION ALL SELECT 'artist_id', artist_id FROM songplays
    UNION ALL SELECT 'start_time', start_time::VARCHAR FROM songplays)
SELECT table_name, column_name, 'duplicate' AS problem, key_value, count(*) AS n_rows
FROM defined GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'songplays', column_name, 'orphan', key_value, count(*)
FROM used ANTI JOIN defined USING (column_name, key_value) GROUP BY ALL
