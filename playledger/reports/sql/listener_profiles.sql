-- What and how much each user listens to.
-- uses: songplays
WITH totals AS (
    SELECT user_id, count(*) AS num_plays, count(DISTINCT song_id) AS num_songs,
           count(DISTINCT artist_id) AS num_artists, min(start_time) AS first_play, max(start_time) AS last_play,
           count(DISTINCT start_time::DATE) AS active_days, count(*) FILTER (level = 'paid') / count(*) AS paid_share
    FROM songplays GROUP BY user_id),
runs AS (
    SELECT user_id, played_on - (row_number() OVER (PARTITION BY user_id ORDER BY played_on))::INTEGER AS run
    FROM (SELECT DISTINCT user_id, start_time::DATE AS played_on FROM songplays)),
streaks AS (
    SELECT user_id, max(n) AS longest_streak
    FROM (SELECT user_id, run, count(*) AS n FROM runs GROUP BY ALL) GROUP BY ALL),
favourites AS (
    SELECT user_id, artist_id AS top_artist_id FROM songplays GROUP BY user_id, artist_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, artist_id) = 1)
SELECT * EXCLUDE (paid_share), paid_share FROM totals JOIN streaks USING (user_id) JOIN favourites USING (user_id)
