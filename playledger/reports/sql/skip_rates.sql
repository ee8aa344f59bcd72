-- How often each track is left before its middle.
-- uses: session_events
WITH plays AS (
    FROM session_events WHERE page = 'NextSong'
    QUALIFY row_number() OVER (PARTITION BY userid, sessionid, ts ORDER BY id) = 1),
timed AS (
    SELECT *, epoch_us(lead(ts) OVER (PARTITION BY userid, sessionid ORDER BY ts)) - epoch_us(ts) AS micros FROM plays)
SELECT song, artist, count(*) AS n_judged, count(*) FILTER (micros < length::DECIMAL(38, 5) * 500000) AS n_skipped,
       n_skipped / n_judged AS skip_rate
FROM timed
WHERE song IS NOT NULL AND artist IS NOT NULL AND length > 0 AND micros IS NOT NULL
GROUP BY song, artist
