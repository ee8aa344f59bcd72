-- The top-level keys of the deliveries and the types of their values.
-- uses: raw_records, loaded_fields
SELECT source, json_key, count(*) AS n_records, count(*) FILTER (type = 'NULL') AS n_nulls,
       count(*) FILTER (type = 'VARCHAR') AS n_strings,
       count(*) FILTER (type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS n_numbers,
       count(*) FILTER (type IN ('BOOLEAN', 'ARRAY', 'OBJECT')) AS n_other, count(place) > 0 AS is_loaded
FROM (SELECT source, member.key AS json_key, member.type FROM raw_records, json_each(doc) member WHERE source <> 'app')
LEFT JOIN loaded_fields USING (source, json_key)
GROUP BY source, json_key
