-- The starting row of each track, with a null version, and every valid delivery.
-- uses: unique_tracks, valid_deliveries
SELECT * EXCLUDE (nb_rows) FROM unique_tracks
UNION ALL BY NAME
SELECT * FROM valid_deliveries
