-- The artist dimension.
SELECT artist_id, artist_name AS name, artist_location AS location,
       CAST(artist_latitude AS DECIMAL(7, 5)) AS latitude, CAST(artist_longitude AS DECIMAL(8, 5)) AS longitude
FROM song_staging
WHERE strlen(artist_id) <= 18 AND coalesce(abs(artist_latitude), 0) < 100 AND coalesce(abs(artist_longitude), 0) < 1000
QUALIFY row_number() OVER (
    PARTITION BY artist_id
    ORDER BY song_id NULLS LAST, artist_name NULLS LAST, artist_location NULLS LAST,
             artist_latitude NULLS LAST, artist_longitude NULLS LAST) = 1
