-- Every play with the details of its user, song, artist and time, without its generated id.
-- uses: songplays, users, songs, artists, time
SELECT p.*, u.first_name, u.last_name, u.gender, u.level AS user_level, s.title, s.year AS release_year, s.duration,
       a.name AS artist_name, a.location AS artist_location, a.latitude, a.longitude, t.* EXCLUDE (start_time)
FROM songplays p
LEFT JOIN (SELECT DISTINCT ON (user_id) * FROM users ORDER BY first_name, last_name, gender, level) u
    ON p.user_id = u.user_id
LEFT JOIN (SELECT DISTINCT ON (song_id) * FROM songs ORDER BY title, year, duration) s ON p.song_id = s.song_id
LEFT JOIN artists a ON p.artist_id = a.artist_id
LEFT JOIN "time" t ON p.start_time = t.start_time
