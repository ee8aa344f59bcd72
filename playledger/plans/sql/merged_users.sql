-- Each user after the new logs are merged into the staged history.
-- uses: new_events
WITH best AS (
    SELECT is_new, TRY_CAST(userid AS INTEGER) AS user_id, firstname, lastname, gender, level, ts
    FROM (SELECT false AS is_new, * FROM event_staging UNION ALL BY NAME SELECT true AS is_new, * FROM new_events)
    WHERE ts IS NOT NULL AND auth <> 'Logged Out' AND coalesce(strlen(level), 0) <= 4
      AND regexp_full_match(userid, ' *[+-]?[0-9]+ *') AND user_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY is_new, user_id
        ORDER BY ts DESC, level DESC NULLS LAST, firstname DESC NULLS LAST, lastname DESC NULLS LAST,
                 gender DESC NULLS LAST) = 1)
SELECT user_id, firstname AS first_name, lastname AS last_name, gender, level, ts AS as_of,
       CASE WHEN NOT is_new THEN 'kept' WHEN count(*) OVER (PARTITION BY user_id) = 1 THEN 'inserted'
            ELSE 'updated' END AS action
FROM best
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, is_new) = 1
