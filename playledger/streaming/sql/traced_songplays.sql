-- The plays with the ids of the staging rows that they come from.
-- uses: matched_pairs
SELECT * EXCLUDE (fits) FROM matched_pairs WHERE fits
