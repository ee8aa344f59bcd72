-- Daily totals over the staged history and the new logs together.
-- uses: new_events
SELECT ts::DATE AS event_date, count(*) AS n_events, count(*) FILTER (page = 'NextSong') AS n_plays,
       count(DISTINCT nullif(userid, '')) AS n_users, bool_or(is_new) AS refreshed
FROM (SELECT ts, userid, sessionid, iteminsession, page, bool_or(is_new) AS is_new
      FROM (SELECT false AS is_new, * FROM event_staging UNION ALL BY NAME SELECT true AS is_new, * FROM new_events)
      WHERE ts IS NOT NULL
      GROUP BY ALL)
GROUP BY event_date
