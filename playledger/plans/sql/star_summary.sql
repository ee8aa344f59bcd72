-- Rows, distinct keys and null cells of the five star tables.
-- uses: songplays, users, songs, artists, time
SELECT 'songplays' AS table_name, count(*) AS n_rows, count(*) AS n_keys,
       4 * count(*) - count(level) - count(session_id) - count(location) - count(user_agent) AS n_nulls
FROM songplays
UNION ALL
SELECT 'users', count(*), count(DISTINCT user_id),
       4 * count(*) - count(first_name) - count(last_name) - count(gender) - count(level)
FROM users
UNION ALL
SELECT 'songs', count(*), count(DISTINCT song_id),
       4 * count(*) - count(title) - count(artist_id) - count(year) - count(duration)
FROM songs
UNION ALL
SELECT 'artists', count(*), count(DISTINCT artist_id),
       4 * count(*) - count(name) - count(location) - count(latitude) - count(longitude)
FROM artists
UNION ALL
SELECT 'time', count(*), count(DISTINCT start_time), 0 FROM "time"
