-- Plays by hour on weekdays and weekends.
-- uses: songplays
SELECT *, num_plays / sum(num_plays) OVER (PARTITION BY weekday) AS share
FROM (SELECT hour(start_time)::SMALLINT AS hour, isodow(start_time) <= 5 AS weekday,
             count(*) AS num_plays, count(DISTINCT user_id) AS num_users
      FROM songplays
      GROUP BY ALL)
