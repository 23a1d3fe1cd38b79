-- uses: unique_tracks
WITH features AS (
    SELECT id, decade, unnest(['danceability', 'energy', 'tempo', 'duration_ms']) AS feature,
        unnest([danceability, energy, tempo, duration_ms::DOUBLE]) AS value
    FROM unique_tracks
), quartiles AS (
    SELECT decade, feature, list(value ORDER BY value)[ceil(count(*) / 4)::BIGINT] AS q1,
        list(value ORDER BY value)[ceil(3 * count(*) / 4)::BIGINT] AS q3
    FROM features
    WHERE value IS NOT NULL
    GROUP BY decade, feature
)
SELECT id, f.feature, f.decade, value, q1, q3, CASE
    WHEN value < q1 - 3 * (q3 - q1) - 1e-9 THEN 'low'
    WHEN value > q3 + 3 * (q3 - q1) + 1e-9 THEN 'high' END AS side
FROM features f
JOIN quartiles q ON f.feature = q.feature AND f.decade IS NOT DISTINCT FROM q.decade
WHERE side IS NOT NULL
