-- uses: unique_tracks, track_credits
WITH credited AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS nb_artists,
        CASE WHEN release_year >= 1920 THEN release_year END AS active_year
    FROM track_credits JOIN unique_tracks USING (id)
), paused AS (
    SELECT *,
        active_year - lag(active_year) OVER (PARTITION BY artist_id ORDER BY active_year) AS gap
    FROM credited
)
SELECT artist_id, count(*) AS nb_tracks, count(*) FILTER (popularity > 70) AS nb_hits,
    count(*) FILTER (nb_artists > 1) AS nb_shared, avg(popularity) AS avg_popularity,
    first(id ORDER BY popularity DESC, id) AS best_track_id, min(active_year) AS first_year,
    max(active_year) AS last_year, nullif(max(gap), 0) AS longest_gap
FROM paused
GROUP BY artist_id
