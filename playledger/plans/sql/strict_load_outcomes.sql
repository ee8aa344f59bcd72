-- What becomes of each log file when one bad line fails it.
-- uses: rejected_records
SELECT file_path, count(*) FILTER (regexp_matches(line_text, '\S')) AS n_records, count(problem) AS n_rejected,
       min(line_number) FILTER (problem IS NOT NULL) AS first_bad_line, n_rejected = 0 AS loaded,
       CASE WHEN loaded THEN n_records ELSE 0 END AS n_staged
FROM event_log_lines LEFT JOIN (FROM rejected_records WHERE source = 'events') USING (file_path, line_number)
GROUP BY file_path
