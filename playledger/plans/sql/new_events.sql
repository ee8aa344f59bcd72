-- The staged rows of the new event logs, without their generated id.
-- uses: accepted_events
SELECT * EXCLUDE (source) FROM accepted_events WHERE source = 'events'
