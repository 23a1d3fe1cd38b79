-- uses: mart_top_artists
SELECT ((row_number() OVER served - 1) // 10 + 1)::INTEGER AS page, 10 AS size,
    ((row_number() OVER served - 1) % 10 + 1)::INTEGER AS position, count(*) OVER () AS total, *
FROM mart_top_artists
WINDOW served AS (ORDER BY artist_popularity DESC NULLS FIRST, artist_name, artist_followers)
