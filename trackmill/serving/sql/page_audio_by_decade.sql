-- uses: mart_audio_by_decade
SELECT ((row_number() OVER served - 1) // 10 + 1)::INTEGER AS page, 10 AS size,
    ((row_number() OVER served - 1) % 10 + 1)::INTEGER AS position, count(*) OVER () AS total, *
FROM mart_audio_by_decade
WINDOW served AS (ORDER BY decade)
