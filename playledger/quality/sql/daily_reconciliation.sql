-- Logged plays, matches and fact rows by day.
-- uses: played_tracks, matched_pairs
SELECT ts::DATE AS play_date, count(*) AS n_events, count(*) FILTER (matches = 0) AS n_unmatched,
       count(*) FILTER (matches = 1) AS n_matched_once, count(*) FILTER (matches > 1) AS n_matched_many,
       sum(matches)::BIGINT AS n_pairs, sum(kept)::BIGINT AS n_songplays
FROM (SELECT p.id, p.ts, count(m.event_id) AS matches, count(*) FILTER (m.fits) AS kept
      FROM played_tracks p LEFT JOIN matched_pairs m ON m.event_id = p.id
      GROUP BY p.id, p.ts)
GROUP BY play_date
