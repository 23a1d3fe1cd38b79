-- One row per valid track row since 1920 and feature; the value may be null.
-- uses: valid_tracks
SELECT release_year, decade, popularity,
    unnest(['popularity', 'danceability', 'energy', 'tempo', 'duration_ms']) AS feature,
    unnest([popularity::DOUBLE, danceability, energy, tempo, duration_ms::DOUBLE]) AS value
FROM valid_tracks
WHERE release_year >= 1920
