-- Users active on each day and in the 7 and 28 days up to it.
WITH visits AS (
    SELECT DISTINCT userid, ts::DATE AS seen FROM event_staging
    WHERE ts IS NOT NULL AND userid <> '' AND auth <> 'Logged Out')
SELECT event_date, count(DISTINCT userid) FILTER (seen = event_date) AS users_1d,
       count(DISTINCT userid) FILTER (seen > event_date - 7) AS users_7d, count(DISTINCT userid) AS users_28d
FROM (SELECT DISTINCT seen AS event_date FROM visits) JOIN visits ON seen BETWEEN event_date - 27 AND event_date
GROUP BY event_date
