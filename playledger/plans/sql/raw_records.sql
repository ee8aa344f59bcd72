-- Every delivered record that is not blank, with its JSON if it is exactly one object.
SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS doc
FROM (SELECT 'events' AS source, file_path, line_number, line_text AS text FROM event_log_lines
      UNION ALL SELECT 'app', file_path, line_number, line_text FROM app_log_lines
      UNION ALL SELECT 'songs', file_path, 1, file_text FROM song_files)
WHERE regexp_matches(text, '\S')
