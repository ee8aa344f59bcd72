-- The plays of the new logs that the fact table lacks, without their generated id.
-- uses: play_sides, songplays
SELECT start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM play_sides p JOIN song_staging s ON song = rtrim(title, ' ') AND artist = rtrim(artist_name, ' ')
WHERE is_new AND strlen(song_id) <= 18 AND strlen(artist_id) <= 18
  AND NOT EXISTS (FROM songplays held
                  WHERE held.start_time = p.start_time AND held.user_id = p.user_id AND held.song_id = s.song_id
                    AND held.session_id IS NOT DISTINCT FROM p.session_id)
