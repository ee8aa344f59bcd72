-- The records that a load rejects, without the wording of value and reason.
-- uses: raw_records, raw_values
SELECT * FROM (
    SELECT source, file_path, line_number, 'not_an_object' AS problem, NULL AS column_name
    FROM raw_records WHERE doc IS NULL
    UNION ALL
    SELECT source, file_path, line_number, 'bad_value', arg_min(column_name, place)
    FROM raw_values WHERE NOT fits GROUP BY source, file_path, line_number)
WHERE source <> 'app'
