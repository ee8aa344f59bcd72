-- The five user names with the most plays.
-- uses: songplays, users
SELECT first_name, last_name, count(*) AS num_plays
FROM songplays JOIN users USING (user_id)
GROUP BY ALL
ORDER BY num_plays DESC, first_name NULLS LAST, last_name NULLS LAST
LIMIT 5
