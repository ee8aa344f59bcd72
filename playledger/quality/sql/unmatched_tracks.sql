-- The played tracks without a catalogue match, and why.
-- uses: played_tracks, listed_tracks
SELECT song, artist,
       CASE WHEN coalesce(song, '') = '' OR coalesce(artist, '') = '' THEN 'incomplete'
            WHEN EXISTS (FROM listed_tracks WHERE lower(ltrim(title, ' ')) = lower(ltrim(song, ' '))
                                              AND lower(ltrim(artist_name, ' ')) = lower(ltrim(artist, ' ')))
                THEN 'case_or_space'
            WHEN EXISTS (FROM listed_tracks WHERE artist_name = artist) THEN 'unknown_title'
            ELSE 'unknown_artist' END AS reason,
       n_events, n_users
FROM (SELECT song, artist, count(*) AS n_events, count(DISTINCT nullif(userid, '')) AS n_users
      FROM played_tracks ANTI JOIN listed_tracks ON title = song AND artist_name = artist
      GROUP BY song, artist)
