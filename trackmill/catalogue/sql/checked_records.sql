-- Every exported track (null delivery_id) and every delivery: raw, typed, and with failed rules.
WITH records AS (
    SELECT *, left(release_date, 4) AS year_text
    FROM (SELECT * FROM track_deliveries UNION ALL BY NAME SELECT * FROM tracks)
), typed AS (
    SELECT *,
        TRY_CAST(regexp_extract(COLUMNS(['popularity', 'duration_ms', 'year_text']),
            '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS BIGINT) AS "typed_\0",
        TRY_CAST(regexp_extract(COLUMNS(['danceability', 'energy', 'tempo']),
            '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) AS "typed_\0"
    FROM records
)
SELECT *, concat_ws(',',
    CASE WHEN id IS NULL THEN 'null_id' END,
    CASE WHEN name IS NULL THEN 'null_name' END,
    CASE WHEN (typed_popularity BETWEEN 0 AND 100) IS NOT TRUE THEN 'bad_popularity' END,
    CASE WHEN (typed_duration_ms > 0) IS NOT TRUE THEN 'bad_duration' END,
    CASE WHEN (length(release_date) >= 4) IS NOT TRUE THEN 'bad_release_date' END) AS reasons
FROM typed
