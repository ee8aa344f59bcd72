-- Every rejected value with the reason for its own record.
SELECT load_id, filename AS file, line_number AS line, left(value, 16) AS value, left(err_reason, 48) AS err_reason
FROM load_error_details JOIN load_errors USING (load_id, filename, line_number)
