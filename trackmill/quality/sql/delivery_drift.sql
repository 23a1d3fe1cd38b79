-- The export is the null day. Band 10 holds the unknown values, and every band half a row more.
-- uses: valid_records
WITH counted_once AS (
    SELECT * FROM valid_records WHERE delivery_id IS NULL
    UNION ALL
    SELECT DISTINCT * FROM valid_records WHERE delivery_id IS NOT NULL
), features AS (
    SELECT received_at::DATE AS received_on,
        unnest(['popularity', 'danceability', 'energy', 'tempo', 'duration_ms']) AS feature,
        unnest([popularity, danceability, energy, tempo, duration_ms]::DOUBLE[]) AS value,
        unnest([100, 1, 1, 250, 600000]) AS span
    FROM counted_once
), banded AS (
    SELECT *, CASE WHEN value IS NULL THEN 10
        ELSE len([edge FOR edge IN range(1, 10) IF value / span >= edge / 10]) END AS band
    FROM features
), distributions AS (
    SELECT received_on, feature, count(*) AS nb_rows, count(value) AS nb_values,
        avg(value) AS mean_value, histogram(band) AS sizes
    FROM banded
    GROUP BY received_on, feature
), shares AS (
    SELECT *, (coalesce(sizes[band], 0) + 0.5) / (nb_rows + 5.5) AS share
    FROM (SELECT *, unnest(range(11)) AS band FROM distributions)
)
SELECT d.received_on, d.feature, d.nb_rows, d.nb_values, d.mean_value, e.mean_value AS export_mean,
    sum((d.share - e.share) * ln(d.share / e.share)) AS stability_index
FROM shares d
LEFT JOIN shares e ON e.received_on IS NULL AND e.feature = d.feature AND e.band = d.band
WHERE d.received_on IS NOT NULL
GROUP BY ALL
