-- uses: valid_tracks
SELECT *, count(*) OVER (PARTITION BY id) AS nb_rows
FROM valid_tracks
QUALIFY row_number() OVER (PARTITION BY id ORDER BY popularity DESC, name, duration_ms, explicit,
    id_artists, release_date, danceability, energy, loudness, acousticness, valence, tempo) = 1
