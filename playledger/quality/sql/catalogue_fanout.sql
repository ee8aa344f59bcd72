-- Titles and artist names with several records, and the plays that this adds.
-- uses: played_tracks, listed_tracks
SELECT title, artist_name, n_rows, n_song_ids, count(p.id) AS n_events, count(p.id) * (n_rows - 1) AS extra_plays
FROM (SELECT title, artist_name, count(*) AS n_rows, count(DISTINCT song_id) AS n_song_ids
      FROM listed_tracks
      WHERE title IS NOT NULL AND artist_name IS NOT NULL
      GROUP BY title, artist_name
      HAVING count(*) > 1)
LEFT JOIN played_tracks p ON song = title AND artist = artist_name
GROUP BY title, artist_name, n_rows, n_song_ids
