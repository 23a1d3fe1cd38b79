-- uses: track_versions
WITH catalogues AS (
    SELECT *
    FROM (SELECT DISTINCT received_at::DATE AS as_of_day FROM track_deliveries)
    JOIN track_versions ON coalesce(received_at::DATE, '-infinity') <= as_of_day
    QUALIFY row_number() OVER (
        PARTITION BY as_of_day, id ORDER BY exported_at DESC, delivery_id DESC) = 1
)
SELECT as_of_day, decade, count(*) AS nb_tracks, count(*) FILTER (popularity > 70) AS nb_hits,
    avg(popularity) AS avg_popularity
FROM catalogues
GROUP BY as_of_day, decade
