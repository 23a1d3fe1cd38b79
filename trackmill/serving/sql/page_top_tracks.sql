-- uses: mart_top_tracks
SELECT ((row_number() OVER served - 1) // 10 + 1)::INTEGER AS page, 10 AS size,
    ((row_number() OVER served - 1) % 10 + 1)::INTEGER AS position, count(*) OVER () AS total, *
FROM mart_top_tracks
WINDOW served AS (ORDER BY popularity DESC, id, artist_name, artist_followers, name, release_date,
    duration_ms, danceability, energy, tempo)
