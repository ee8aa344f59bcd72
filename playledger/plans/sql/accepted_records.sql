-- The accepted records with their cut texts (t) and their numbers (n) by column name.
-- uses: raw_values
SELECT source, file_path, line_number,
       map_from_entries(list((column_name, cut))) AS t, map_from_entries(list((column_name, number))) AS n
FROM raw_values
WHERE accepted
GROUP BY source, file_path, line_number
