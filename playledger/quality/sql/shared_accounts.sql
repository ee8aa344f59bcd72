-- The accounts that play in several sessions at once.
WITH plays AS (
    SELECT userid, sessionid, ts, max(length) * 1000000 AS micros
    FROM event_staging
    WHERE page = 'NextSong' AND ts IS NOT NULL AND length > 0 AND userid != '' AND sessionid != ''
    GROUP BY ALL),
runs AS (
    SELECT userid, sessionid, epoch_us(ts)::HUGEINT AS started,
           least(epoch_us(ts) + micros::HUGEINT, lead(epoch_us(ts)) OVER (PARTITION BY userid, sessionid ORDER BY ts)) AS ended
    FROM plays),
stretches AS (
    SELECT userid, instant, lead(instant) OVER (PARTITION BY userid ORDER BY instant) - instant AS micros
    FROM (SELECT DISTINCT userid, unnest([started, ended]) AS instant FROM runs)),
counted AS (
    SELECT s.userid, instant, micros, count(DISTINCT sessionid) AS playing
    FROM stretches s JOIN runs r ON s.userid = r.userid AND started <= instant AND instant < ended
    GROUP BY ALL)
SELECT userid, max(playing) AS peak_sessions,
       make_timestamp(first(instant ORDER BY playing DESC, instant)::BIGINT) AS peak_at,
       (sum(micros) FILTER (playing > 1))::DECIMAL(28, 0) * 0.000001 AS overlap_seconds,
       sum(micros)::DECIMAL(28, 0) * 0.000001 AS playing_seconds
FROM counted
GROUP BY userid
HAVING max(playing) > 1
