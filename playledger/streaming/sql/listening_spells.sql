-- Each user's runs of plays with at most 30 minutes between neighbours.
WITH plays AS (
    SELECT userid, ts, coalesce(ts > lag(ts) OVER (PARTITION BY userid ORDER BY ts) + INTERVAL 30 MINUTE, true) AS opens
    FROM event_staging WHERE page = 'NextSong' AND ts IS NOT NULL AND userid <> '')
SELECT userid, min(ts) AS started, max(ts) AS ended, count(*) AS n_plays
FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY userid ORDER BY ts) AS spell FROM plays)
GROUP BY userid, spell
