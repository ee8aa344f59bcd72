-- The events that can be placed on a session's timeline.
SELECT * FROM event_staging WHERE ts IS NOT NULL AND userid <> '' AND sessionid <> ''
