-- uses: feature_values
SELECT release_year, feature, count(*) AS nb_tracks, avg(value) AS mean_value,
    (SELECT avg(value) FROM feature_values o WHERE o.feature = f.feature
        AND o.release_year BETWEEN f.release_year - 4 AND f.release_year) AS moving_mean,
    (SELECT avg(value) FROM feature_values o WHERE o.feature = f.feature
        AND o.release_year = f.release_year - 1) AS previous_mean
FROM feature_values f
WHERE value IS NOT NULL
GROUP BY release_year, feature
