-- The text values that loading cuts.
-- uses: raw_values
SELECT source, file_path, line_number, column_name, strlen(raw) AS n_bytes, strlen(cut)::INTEGER AS kept_bytes
FROM raw_values
WHERE source <> 'app' AND accepted AND kind = 'text' AND strlen(raw) > 256
