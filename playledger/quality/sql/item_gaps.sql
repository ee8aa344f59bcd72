-- The runs of item numbers missing from each session.
SELECT sessionid, previous + 1 AS first_missing, item - 1 AS last_missing, item::BIGINT - previous - 1 AS n_missing
FROM (SELECT *, lag(item, 1, -1) OVER (PARTITION BY sessionid ORDER BY item) AS previous
      FROM (SELECT DISTINCT sessionid, iteminsession AS item FROM event_staging WHERE sessionid <> '' AND item >= 0))
WHERE n_missing > 0
