-- Sessions that view plans, check out and subscribe, by week.
-- uses: session_events
WITH entries AS (
    SELECT userid, sessionid, min(ts) AS entered FROM session_events
    WHERE page = 'Plans' AND level = 'free' GROUP BY ALL),
checkouts AS (
    SELECT userid, sessionid, min(ts) AS checked_out FROM session_events JOIN entries USING (userid, sessionid)
    WHERE page = 'Checkout' AND ts >= entered GROUP BY ALL),
subscriptions AS (
    SELECT userid, sessionid, min(ts) AS subscribed FROM session_events JOIN checkouts USING (userid, sessionid)
    WHERE page = 'Subscribed' AND ts >= checked_out GROUP BY ALL)
SELECT date_trunc('week', entered)::DATE AS week_start, count(*) AS n_entered, count(checked_out) AS n_checked_out,
       count(subscribed) AS n_subscribed, n_subscribed / n_entered AS conversion
FROM entries LEFT JOIN checkouts USING (userid, sessionid) LEFT JOIN subscriptions USING (userid, sessionid)
GROUP BY week_start
