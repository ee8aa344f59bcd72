-- The fact table, without its generated id.
-- uses: matched_pairs
SELECT * EXCLUDE (event_id, song_row_id, fits) FROM matched_pairs WHERE fits
