-- The staged values that break a rule of the star.
WITH user_events AS (FROM event_staging WHERE page = 'NextSong' OR auth <> 'Logged Out')
SELECT 'event_staging' AS table_name, id, 'ts' AS column_name, 'missing' AS problem FROM event_staging WHERE ts IS NULL
UNION ALL SELECT 'event_staging', id, 'userid', 'missing' FROM user_events WHERE userid IS NULL
UNION ALL SELECT 'event_staging', id, 'userid', 'not_integer' FROM user_events
    WHERE userid IS NOT NULL
      AND NOT (regexp_full_match(userid, ' *[+-]?[0-9]+ *') AND TRY_CAST(userid AS INTEGER) IS NOT NULL)
UNION ALL SELECT 'event_staging', id, 'level', 'too_long' FROM user_events WHERE strlen(level) > 4
UNION ALL SELECT 'event_staging', id, 'sessionid', 'not_integer' FROM event_staging
    WHERE page = 'NextSong' AND sessionid IS NOT NULL
      AND NOT (regexp_full_match(sessionid, ' *[+-]?[0-9]+ *') AND TRY_CAST(sessionid AS INTEGER) IS NOT NULL)
UNION ALL SELECT 'song_staging', id, 'song_id', 'missing' FROM song_staging WHERE song_id IS NULL
UNION ALL SELECT 'song_staging', id, 'song_id', 'too_long' FROM song_staging WHERE strlen(song_id) > 18
UNION ALL SELECT 'song_staging', id, 'artist_id', 'missing' FROM song_staging WHERE artist_id IS NULL
UNION ALL SELECT 'song_staging', id, 'artist_id', 'too_long' FROM song_staging WHERE strlen(artist_id) > 18
UNION ALL SELECT 'song_staging', id, 'year', 'overflow' FROM song_staging WHERE year NOT BETWEEN -32768 AND 32767
UNION ALL SELECT 'song_staging', id, 'duration', 'overflow' FROM song_staging WHERE abs(duration) >= 10000
UNION ALL SELECT 'song_staging', id, 'artist_latitude', 'overflow' FROM song_staging
    WHERE abs(artist_latitude) >= 100
UNION ALL SELECT 'song_staging', id, 'artist_longitude', 'overflow' FROM song_staging
    WHERE abs(artist_longitude) >= 1000
