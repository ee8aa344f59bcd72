-- Every loaded field of every well-formed record, and whether it and its whole record fit.
-- uses: raw_records, loaded_fields
SELECT *, bool_and(fits) OVER (PARTITION BY source, file_path, line_number) AS accepted,
       CASE WHEN strlen(raw) <= 256 THEN raw
            ELSE left(raw, len(list_filter(range(1, 257), lambda n: strlen(left(raw, n)) <= 256))) END AS cut
FROM (SELECT source, file_path, line_number, place, column_name, kind,
             json_extract_string(doc, path) AS raw,
             TRY_CAST(raw AS DECIMAL(38, 15)) AS number,
             raw IS NULL OR coalesce(CASE kind
                 WHEN 'text' THEN true
                 WHEN 'int' THEN number = floor(number) AND number BETWEEN -2147483648 AND 2147483647
                 WHEN 'millis' THEN number = floor(number) AND number BETWEEN -62135596800000 AND 253402300799999
                 WHEN 'decimal' THEN abs(round(number, 5)) < 10000000000000
                 WHEN 'rounded' THEN abs(round(number)) < 1000000000000000000 END, false) AS fits
      FROM raw_records JOIN loaded_fields USING (source)
      WHERE doc IS NOT NULL)
