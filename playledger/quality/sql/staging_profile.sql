-- Nulls, distinct values, skew and width of every staging column.
WITH cells AS (
    SELECT 'event_staging' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM event_staging)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'song_staging', * FROM (SELECT COLUMNS(*)::VARCHAR FROM song_staging)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))),
counted AS (
    SELECT *, count(value) OVER (PARTITION BY table_name, column_name, value) AS copies,
           column_name NOT IN ('id', 'iteminsession', 'length', 'registration', 'ts', 'num_songs', 'year', 'duration',
                               'artist_latitude', 'artist_longitude') AS is_text
    FROM cells)
SELECT table_name, column_name, count(*) AS n_rows, count(*) - count(value) AS n_nulls,
       count(DISTINCT value) AS n_distinct, max(copies) AS top_count,
       CASE WHEN is_text THEN count(*) FILTER (value = '') END AS n_empty,
       CASE WHEN is_text THEN max(strlen(value))::INTEGER END AS max_bytes
FROM counted
GROUP BY table_name, column_name, is_text
