-- Artist ids grouped by chains of shared names.
WITH RECURSIVE names AS (
    SELECT DISTINCT artist_id, nullif(lower(trim(artist_name, ' ')), '') AS name
    FROM song_staging WHERE artist_id IS NOT NULL),
links AS (SELECT DISTINCT a.artist_id AS one, b.artist_id AS other FROM names a JOIN names b USING (name)),
reach (artist_id, reached) AS (
    SELECT artist_id, artist_id FROM names
    UNION SELECT artist_id, other FROM reach JOIN links ON one = reached)
SELECT artist_id, min(reached) AS group_id, count(DISTINCT reached) AS group_size FROM reach GROUP BY artist_id
