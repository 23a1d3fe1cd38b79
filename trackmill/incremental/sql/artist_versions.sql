-- The starting row of each artist, with a null version, and every update.
-- uses: unique_artists
SELECT * FROM unique_artists
UNION ALL BY NAME
SELECT * FROM artist_updates WHERE id IS NOT NULL
