-- A full rebuild from the current tracks and artists.
-- uses: mart_genre_popularity with silver_input = upsert_tracks and artists = upsert_artists
SELECT * FROM mart_genre_popularity
