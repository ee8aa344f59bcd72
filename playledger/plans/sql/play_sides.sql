-- The staged and the new play events in the fact table's types, less those that can never fit it.
-- uses: new_events
SELECT is_new, rtrim(song, ' ') AS song, rtrim(artist, ' ') AS artist, id AS event_id, ts AS start_time,
       TRY_CAST(userid AS INTEGER) AS user_id, level, TRY_CAST(sessionid AS INTEGER) AS session_id, location,
       useragent AS user_agent
FROM (SELECT false AS is_new, * FROM event_staging UNION ALL BY NAME SELECT true AS is_new, * FROM new_events)
WHERE page = 'NextSong' AND ts IS NOT NULL AND coalesce(strlen(level), 0) <= 4
  AND regexp_full_match(userid, ' *[+-]?[0-9]+ *') AND user_id IS NOT NULL
  AND (sessionid IS NULL OR regexp_full_match(sessionid, ' *[+-]?[0-9]+ *') AND session_id IS NOT NULL)
