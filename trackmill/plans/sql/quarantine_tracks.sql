-- uses: checked_records
SELECT id, name, popularity, duration_ms, explicit, id_artists, release_date, danceability, energy,
    loudness, acousticness, valence, tempo, reasons
FROM checked_records
WHERE delivery_id IS NULL AND reasons <> ''
