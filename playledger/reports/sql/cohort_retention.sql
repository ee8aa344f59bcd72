-- Listeners by week of their first play and weeks since.
-- uses: songplays
WITH weeks AS (SELECT DISTINCT user_id, date_trunc('week', start_time)::DATE AS week FROM songplays),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY ALL),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY ALL)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_since, count(*) AS num_users, cohort_size,
       count(*) / cohort_size AS retention
FROM weeks JOIN cohorts USING (user_id) JOIN sizes USING (cohort_week)
GROUP BY cohort_week, weeks_since, cohort_size
