-- The user dimension.
SELECT TRY_CAST(userid AS INTEGER) AS user_id, firstname AS first_name, lastname AS last_name, gender, level
FROM (SELECT * FROM event_staging
      WHERE auth <> 'Logged Out'
      QUALIFY rank() OVER (PARTITION BY userid ORDER BY ts DESC NULLS FIRST) = 1)
WHERE regexp_full_match(userid, ' *[+-]?[0-9]+ *') AND user_id IS NOT NULL AND coalesce(strlen(level), 0) <= 4
