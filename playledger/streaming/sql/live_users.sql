-- Each user's latest profile.
SELECT userid, firstname AS first_name, lastname AS last_name, gender, level, ts AS as_of,
       min(ts) OVER (PARTITION BY userid) AS first_seen, count(*) OVER (PARTITION BY userid) AS n_events
FROM event_staging
WHERE ts IS NOT NULL AND userid <> '' AND auth <> 'Logged Out'
QUALIFY row_number() OVER (PARTITION BY userid ORDER BY ts DESC, id DESC) = 1
