-- The catalogue records with title and artist name as they are matched.
SELECT * REPLACE (rtrim(title, ' ') AS title, rtrim(artist_name, ' ') AS artist_name) FROM song_staging
