-- The time dimension.
SELECT DISTINCT ts AS start_time, hour(ts)::SMALLINT AS hour, day(ts)::SMALLINT AS day, week(ts)::SMALLINT AS week,
       month(ts)::SMALLINT AS month, year(ts)::SMALLINT AS year, isodow(ts) <= 5 AS weekday
FROM event_staging
WHERE ts IS NOT NULL
