-- The song dimension.
SELECT DISTINCT song_id, title, artist_id, CAST(year AS SMALLINT) AS year, CAST(duration AS DECIMAL(9, 5)) AS duration
FROM song_staging
WHERE strlen(song_id) <= 18 AND coalesce(strlen(artist_id), 0) <= 18
  AND coalesce(year, 0) BETWEEN -32768 AND 32767 AND coalesce(abs(duration), 0) < 10000
