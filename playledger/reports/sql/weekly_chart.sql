-- Each week's top ten songs.
-- uses: songplays
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY num_plays DESC, song_id) AS place
    FROM (SELECT date_trunc('week', start_time)::DATE AS week_start, song_id, count(*) AS num_plays
          FROM songplays GROUP BY ALL))
SELECT r.week_start, r.place::INTEGER AS chart_rank, r.song_id, r.num_plays, earlier.place AS previous_rank,
       count(*) OVER (PARTITION BY r.song_id ORDER BY r.week_start) AS weeks_on_chart
FROM ranked r LEFT JOIN ranked earlier ON earlier.song_id = r.song_id AND earlier.week_start = r.week_start - 7
WHERE r.place <= 10
