-- Plays on a ten-degree grid of artists' homes.
-- uses: songplays, artists
SELECT (floor(latitude / 10) * 10)::INTEGER AS cell_latitude, (floor(longitude / 10) * 10)::INTEGER AS cell_longitude,
       count(*) AS num_plays, count(DISTINCT artist_id) AS num_artists, count(DISTINCT user_id) AS num_users
FROM songplays LEFT JOIN (FROM artists WHERE abs(latitude) <= 90 AND abs(longitude) <= 180) USING (artist_id)
GROUP BY ALL
