-- Each song after the new catalogue files are merged into the staged history.
-- uses: new_songs
WITH best AS (
    SELECT is_new, song_id, {'title': title, 'artist_id': artist_id, 'year': year, 'duration': duration} AS song
    FROM (SELECT false AS is_new, * FROM song_staging UNION ALL BY NAME SELECT true AS is_new, * FROM new_songs)
    WHERE strlen(song_id) <= 18 AND coalesce(strlen(artist_id), 0) <= 18
      AND coalesce(year, 0) BETWEEN -32768 AND 32767 AND coalesce(abs(duration), 0) < 10000
    QUALIFY row_number() OVER (PARTITION BY is_new, song_id ORDER BY id DESC, file_path DESC) = 1),
merged AS (
    SELECT song_id, coalesce(b.song, s.song) AS song,
           CASE WHEN s.song IS NULL THEN 'inserted'
                WHEN b.song IS NOT NULL AND b.song IS DISTINCT FROM s.song THEN 'updated' ELSE 'kept' END AS action
    FROM (FROM best WHERE NOT is_new) s FULL JOIN (FROM best WHERE is_new) b USING (song_id))
SELECT song_id, song.title, song.artist_id, song.year::SMALLINT AS year,
       song.duration::DECIMAL(9, 5) AS duration, action
FROM merged
