-- Each place's five most played artists.
-- uses: songplays, artists
SELECT p.location,
       (row_number() OVER (PARTITION BY p.location ORDER BY num_plays DESC, artist_id))::INTEGER AS artist_rank,
       artist_id, name, num_plays, num_plays / sum(num_plays) OVER (PARTITION BY p.location) AS share
FROM (SELECT location, artist_id, count(*) AS num_plays FROM songplays WHERE location <> '' GROUP BY ALL) p
LEFT JOIN artists USING (artist_id)
QUALIFY artist_rank <= 5
