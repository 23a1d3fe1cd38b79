-- The exported tracks (null delivery_id) and deliveries that fail no rule, typed.
-- uses: checked_records
SELECT delivery_id, exported_at, received_at, id, name,
    typed_popularity::INTEGER AS popularity, typed_duration_ms AS duration_ms,
    explicit, id_artists, release_date,
    CASE WHEN isfinite(typed_danceability) THEN typed_danceability END AS danceability,
    CASE WHEN isfinite(typed_energy) THEN typed_energy END AS energy,
    loudness, acousticness, valence,
    CASE WHEN isfinite(typed_tempo) THEN typed_tempo END AS tempo,
    typed_year_text::INTEGER AS release_year,
    (typed_year_text - typed_year_text % 10)::INTEGER AS decade
FROM checked_records
WHERE reasons = ''
