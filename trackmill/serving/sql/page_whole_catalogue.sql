-- uses: unique_tracks
SELECT id, (row_number() OVER served - 1) // 100 + 1 AS page,
    ((row_number() OVER served - 1) % 100 + 1)::INTEGER AS position, count(*) OVER () AS total,
    name, popularity, decade
FROM unique_tracks
WINDOW served AS (ORDER BY popularity DESC, id)
