-- uses: feature_values
SELECT decade, popularity > 70 AS is_hit, feature, count(*) AS nb_tracks, avg(value) AS mean_value,
    stddev_samp(value) AS stddev_value, quantile_cont(value, 0.25) AS q1,
    quantile_cont(value, 0.5) AS median_value, quantile_cont(value, 0.75) AS q3
FROM feature_values
WHERE feature <> 'popularity' AND value IS NOT NULL
GROUP BY ALL
