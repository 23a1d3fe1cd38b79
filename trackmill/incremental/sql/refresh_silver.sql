-- A full rebuild from the current tracks and artists.
-- uses: ranked_silver with silver_input = upsert_tracks and artists = upsert_artists
SELECT * EXCLUDE (delivery_id, exported_at) FROM ranked_silver
