-- What each user loses when everyone last seen before October 2018 is erased.
-- uses: songplays, users
WITH seen AS (
    SELECT try_cast(userid AS INTEGER) AS user_id, count(*) AS n_events,
           coalesce(max(ts) < TIMESTAMP '2018-10-01', false) AS erased
    FROM event_staging
    WHERE regexp_full_match(userid, ' *[+-]?[0-9]+ *') AND try_cast(userid AS INTEGER) IS NOT NULL
    GROUP BY ALL),
counted AS (
    SELECT *, (SELECT count(*) FROM songplays p WHERE p.user_id = seen.user_id) AS n_plays,
           (SELECT count(*) FROM users u WHERE u.user_id = seen.user_id) AS n_users
    FROM seen)
SELECT user_id, erased, if(erased, n_events, 0) AS n_events_removed, if(erased, n_plays, 0) AS n_songplays_removed,
       if(erased, n_users, 0) AS n_user_rows_removed, if(erased, 0, n_events + n_plays + n_users) AS n_left
FROM counted
