-- Plays and artists by gender, tier and kind of day.
-- uses: songplays, users
SELECT u.gender, p.level, isodow(p.start_time) <= 5 AS weekday,
       count(*) AS num_plays, count(DISTINCT p.artist_id) AS num_artists
FROM songplays p JOIN users u USING (user_id)
GROUP BY ALL
