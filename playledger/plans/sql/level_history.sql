-- Each user's periods on one tier.
WITH instants AS (
    SELECT userid, ts, level FROM event_staging
    WHERE ts IS NOT NULL AND userid <> '' AND auth <> 'Logged Out' AND level IN ('free', 'paid')
    QUALIFY row_number() OVER (PARTITION BY userid, ts ORDER BY id DESC) = 1),
changes AS (FROM instants QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY userid ORDER BY ts))
SELECT userid, level, ts AS valid_from, lead(ts) OVER (PARTITION BY userid ORDER BY ts) AS valid_to,
       valid_to IS NULL AS is_current
FROM changes
