-- Staged and rejected lines of each log file.
-- uses: raw_records, new_events
SELECT r.file_path, count(e.file_path) AS n_staged, count(*) - count(e.file_path) AS n_rejected,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM raw_records r LEFT JOIN new_events e ON e.file_path = r.file_path AND e.line_number = r.line_number
WHERE r.source = 'events'
GROUP BY r.file_path
