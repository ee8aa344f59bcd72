-- Each play event with its one best catalogue song.
SELECT e.id AS event_id, s.song_id, s.artist_id, count(DISTINCT s.song_id) OVER (PARTITION BY e.id) AS n_candidates
FROM (SELECT id, length, trim(lower(nfc_normalize(song)), ' ' || chr(9)) AS song,
             trim(lower(nfc_normalize(artist)), ' ' || chr(9)) AS artist
      FROM event_staging WHERE page = 'NextSong') e
LEFT JOIN (SELECT id, song_id, artist_id, duration,
                  nullif(trim(lower(nfc_normalize(title)), ' ' || chr(9)), '') AS song,
                  nullif(trim(lower(nfc_normalize(artist_name)), ' ' || chr(9)), '') AS artist
           FROM song_staging WHERE song_id IS NOT NULL) s USING (song, artist)
QUALIFY row_number() OVER (PARTITION BY e.id ORDER BY abs(duration - length) NULLS LAST, s.id) = 1
