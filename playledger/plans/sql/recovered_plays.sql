-- The staged plays that only the new catalogue files match.
-- uses: play_sides, new_songs
SELECT DISTINCT event_id, start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM (FROM play_sides ANTI JOIN song_staging ON song = rtrim(title, ' ') AND artist = rtrim(artist_name, ' '))
JOIN new_songs ON song = rtrim(title, ' ') AND artist = rtrim(artist_name, ' ')
WHERE NOT is_new AND strlen(song_id) <= 18 AND strlen(artist_id) <= 18
