-- Every rejected value of a load with every reason of that load.
SELECT load_id, substring(d.filename, 14, 20) AS file, d.line_number AS line, left(d.value, 16) AS value,
       left(e.err_reason, 48) AS err_reason
FROM load_error_details d JOIN load_errors e USING (load_id)
