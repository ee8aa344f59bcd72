-- One line per session.
-- uses: session_events
SELECT userid, sessionid, min(ts) AS started, max(ts) AS ended, count(*) AS n_events,
       count(*) FILTER (page = 'NextSong') AS n_plays,
       coalesce(sum(length) FILTER (page = 'NextSong' AND length > 0), 0)::DECIMAL(28, 5) AS track_seconds,
       first(page ORDER BY ts, id) AS first_page, last(page ORDER BY ts, id) AS last_page
FROM session_events
GROUP BY userid, sessionid
