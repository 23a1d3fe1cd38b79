-- uses: unique_tracks, upsert_tracks
WITH b AS (
    SELECT *, rank() OVER (PARTITION BY decade ORDER BY popularity DESC) AS old_rank
    FROM unique_tracks
), a AS (
    SELECT *, rank() OVER (PARTITION BY decade ORDER BY popularity DESC) AS new_rank
    FROM upsert_tracks
)
SELECT decade,
    (row_number() OVER (PARTITION BY decade ORDER BY new_rank - old_rank, id))::INTEGER AS position,
    id, b.popularity AS old_popularity, a.popularity AS new_popularity, old_rank, new_rank,
    old_rank - new_rank AS places_gained
FROM b JOIN a USING (id, decade)
WHERE new_rank < old_rank
QUALIFY position <= 20
