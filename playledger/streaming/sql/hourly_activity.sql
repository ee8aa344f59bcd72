-- Distinct events and plays per hour and tier.
SELECT date_trunc('hour', ts) AS hour_start, level, count(*) AS n_events, count(*) FILTER (page = 'NextSong') AS n_plays
FROM (SELECT DISTINCT ts, userid, sessionid, iteminsession, page, level FROM event_staging WHERE ts IS NOT NULL)
GROUP BY ALL
