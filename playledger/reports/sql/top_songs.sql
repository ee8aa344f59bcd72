-- The ten most played titles with their artists.
-- uses: songplays, songs, artists
SELECT s.title, a.name, count(*) AS num_plays
FROM songplays p JOIN songs s USING (song_id) JOIN artists a ON a.artist_id = p.artist_id
GROUP BY ALL
ORDER BY num_plays DESC, title NULLS LAST, name NULLS LAST
LIMIT 10
