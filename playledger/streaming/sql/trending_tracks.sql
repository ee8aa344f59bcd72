-- The top ten tracks of each 24-hour window, moving by six hours.
-- uses: played_tracks
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, song, artist))::INTEGER AS track_rank,
       song, artist, count(*) AS n_plays
FROM (SELECT song, artist, time_bucket(INTERVAL 6 HOUR, ts) - to_hours(unnest([0, 6, 12, 18])) AS window_start
      FROM played_tracks
      WHERE ts IS NOT NULL AND song IS NOT NULL AND artist IS NOT NULL)
GROUP BY window_start, song, artist
QUALIFY track_rank <= 10
