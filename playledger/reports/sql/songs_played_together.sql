-- Each song's five most frequent companions in a session.
-- uses: songplays
WITH members AS (SELECT DISTINCT user_id, session_id, song_id FROM songplays WHERE session_id IS NOT NULL),
counted AS (SELECT *, count(*) OVER (PARTITION BY song_id) AS support FROM members)
SELECT a.song_id, (row_number() OVER (PARTITION BY a.song_id ORDER BY count(*) DESC, b.song_id))::INTEGER AS pair_rank,
       b.song_id AS other_song_id, count(*) AS n_sessions, count(*) / (a.support + b.support - count(*)) AS jaccard
FROM counted a JOIN counted b ON a.user_id = b.user_id AND a.session_id = b.session_id AND a.song_id <> b.song_id
GROUP BY a.song_id, b.song_id, a.support, b.support
HAVING count(*) >= 2
QUALIFY pair_rank <= 5
