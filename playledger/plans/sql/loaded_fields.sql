-- The staging column, kind of value and JSON path of every field that a load reads.
WITH event_fields (place, json_key, kind) AS (
    VALUES (1, 'artist', 'text'), (2, 'auth', 'text'), (3, 'firstName', 'text'), (4, 'gender', 'text'),
           (5, 'itemInSession', 'int'), (6, 'lastName', 'text'), (7, 'length', 'decimal'), (8, 'level', 'text'),
           (9, 'location', 'text'), (10, 'method', 'text'), (11, 'page', 'text'), (12, 'registration', 'rounded'),
           (13, 'sessionId', 'text'), (14, 'song', 'text'), (15, 'status', 'text'), (16, 'ts', 'millis'),
           (17, 'userAgent', 'text'), (18, 'userId', 'text')),
song_fields (place, json_key, kind) AS (
    VALUES (1, 'song_id', 'text'), (2, 'num_songs', 'int'), (3, 'title', 'text'), (4, 'artist_name', 'text'),
           (5, 'artist_latitude', 'decimal'), (6, 'year', 'int'), (7, 'duration', 'decimal'), (8, 'artist_id', 'text'),
           (9, 'artist_longitude', 'decimal'), (10, 'artist_location', 'text'))
SELECT *, lower(json_key) AS column_name
FROM (SELECT 'events' AS source, *, '$.' || json_key AS path FROM event_fields
      UNION ALL SELECT 'songs', *, '$.' || json_key FROM song_fields
      UNION ALL SELECT 'app', f.*, replace(replace(p.json_path, '[''', '."'), ''']', '"')
      FROM event_fields f JOIN app_jsonpaths p ON p.column_number = f.place)
