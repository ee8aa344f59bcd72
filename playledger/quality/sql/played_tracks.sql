-- The play events with song and artist as they are matched.
SELECT * REPLACE (rtrim(song, ' ') AS song, rtrim(artist, ' ') AS artist) FROM event_staging WHERE page = 'NextSong'
