-- The typed tracks that silver is built from. Jobs with other tracks replace this statement.
-- uses: valid_tracks
SELECT * FROM valid_tracks
