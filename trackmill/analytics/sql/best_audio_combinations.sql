-- uses: valid_tracks
WITH banded AS (
    SELECT decade, popularity,
        len(list_filter(range(1, 5), lambda edge: edge / 5 <= danceability))::INTEGER AS dance_band,
        len(list_filter(range(1, 5), lambda edge: edge / 5 <= energy))::INTEGER AS energy_band,
        least(duration_ms // 60000, 6)::INTEGER AS duration_band,
        avg(popularity) OVER (PARTITION BY decade) AS decade_mean
    FROM valid_tracks
    WHERE decade >= 1920 AND danceability BETWEEN 0 AND 1 AND energy BETWEEN 0 AND 1
)
SELECT decade,
    (row_number() OVER (PARTITION BY decade ORDER BY sum(popularity) / count(*) DESC, count(*) DESC,
        dance_band, energy_band, duration_band))::INTEGER AS position,
    dance_band, energy_band, duration_band, count(*) AS nb_tracks,
    avg(popularity) AS avg_popularity, min(decade_mean) AS decade_avg_popularity
FROM banded
GROUP BY decade, dance_band, energy_band, duration_band
HAVING count(*) >= 5
QUALIFY position <= 5
