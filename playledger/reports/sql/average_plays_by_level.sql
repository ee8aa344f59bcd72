-- Plays per user in each tier.
-- uses: songplays
SELECT level, count(*) AS num_plays, count(DISTINCT user_id) AS num_users, num_plays / num_users AS avg_plays
FROM songplays
GROUP BY level
