-- Plays, users and songs by calendar period and tier.
-- uses: songplays
SELECT CASE grouping(year, month, day) WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'all' END AS grain,
       year, month, day, grouping(level) = 1 AS all_levels, level,
       count(*) AS num_plays, count(DISTINCT user_id) AS num_users, count(DISTINCT song_id) AS num_songs
FROM (SELECT *, year(start_time)::SMALLINT AS year, month(start_time)::SMALLINT AS month,
             day(start_time)::SMALLINT AS day
      FROM songplays)
GROUP BY ROLLUP (year, month, day), ROLLUP (level)
HAVING count(*) > 0
