-- User rows per tier.
-- uses: users
SELECT level, count(*) AS num_users FROM users GROUP BY ALL
