-- Plays by browser and platform.
-- uses: songplays
SELECT coalesce(nullif(trim(split_part(agent, '/', 1), ' '), ''), 'unknown') AS browser,
       coalesce(nullif(trim(regexp_extract(agent, '\(([^;)]*)', 1), ' '), ''), 'unknown') AS platform,
       count(*) AS num_plays, count(DISTINCT user_id) AS num_users, count(*) FILTER (level = 'paid') AS paid_plays
FROM (SELECT *, replace(user_agent, '"', '') AS agent FROM songplays)
GROUP BY ALL
