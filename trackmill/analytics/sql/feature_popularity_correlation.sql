-- uses: feature_values
WITH ranked AS (
    SELECT *,
        CASE WHEN value IS NOT NULL THEN (rank() OVER v + count(*) OVER v) / 2 END AS value_rank,
        (rank() OVER p + count(*) OVER p) / 2 AS popularity_rank
    FROM feature_values
    WHERE feature <> 'popularity'
    WINDOW v AS (PARTITION BY decade, feature, value IS NULL ORDER BY value),
        p AS (PARTITION BY decade, feature, value IS NULL ORDER BY popularity)
)
SELECT decade, feature, count(value) AS nb_tracks,
    nullif(corr(value, popularity), 'NaN'::DOUBLE) AS pearson,
    nullif(corr(value_rank, popularity_rank), 'NaN'::DOUBLE) AS spearman
FROM ranked
GROUP BY decade, feature
