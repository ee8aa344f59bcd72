-- The staged rows of the nested app logs, without their generated id.
-- uses: accepted_events
SELECT * EXCLUDE (source) FROM accepted_events WHERE source = 'app'
