-- The catalogue files by top folder, without the number of files they are packed into.
SELECT CASE WHEN len(string_split(file_path, '/')) > 2 THEN split_part(file_path, '/', 2) ELSE '' END AS folder,
       count(*) AS n_records, sum(strlen(file_text))::BIGINT AS n_bytes,
       min(file_path) AS first_path, max(file_path) AS last_path
FROM song_files
GROUP BY folder
