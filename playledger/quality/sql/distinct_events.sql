-- The first copy of each staged event.
SELECT min(id) AS id, * EXCLUDE (id), count(*) AS n_copies FROM event_staging GROUP BY ALL
