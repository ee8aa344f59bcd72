-- Past load failures by column and reason.
SELECT e.column_name, rtrim(e.err_reason, ' ') AS err_reason,
       count(DISTINCT (e.load_id, e.filename, e.line_number)) AS n_records, count(DISTINCT e.load_id) AS n_loads,
       count(DISTINCT (e.load_id, e.filename, e.line_number)) FILTER (d.load_id IS NULL) AS n_without_detail,
       min(rtrim(d.value, ' ')) AS example_value
FROM load_errors e
LEFT JOIN load_error_details d ON d.load_id = e.load_id AND d.filename = e.filename AND d.line_number = e.line_number
GROUP BY 1, 2
