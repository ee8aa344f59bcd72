-- Songs, played songs and plays by decade.
-- uses: songplays, songs
SELECT decade, count(DISTINCT s.song_id) AS num_songs, count(DISTINCT p.song_id) AS num_played,
       count(p.song_id) AS num_plays
FROM (SELECT song_id, (min(year) FILTER (year > 0) // 10 * 10)::INTEGER AS decade FROM songs GROUP BY song_id) s
LEFT JOIN songplays p ON p.song_id = s.song_id
GROUP BY decade
