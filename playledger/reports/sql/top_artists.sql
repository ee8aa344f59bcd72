-- The five most played artist names.
-- uses: songplays, artists
SELECT name, count(*) AS num_plays
FROM songplays JOIN artists USING (artist_id)
GROUP BY ALL
ORDER BY num_plays DESC, name NULLS LAST
LIMIT 5
