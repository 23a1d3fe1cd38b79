-- Means are rounded as decimals, so that halves go away from zero.
-- uses: silver_rows
SELECT decade,
    round(avg(popularity)::DECIMAL(38, 12), 2)::DOUBLE AS avg_popularity,
    round(avg(danceability)::DECIMAL(38, 12), 4)::DOUBLE AS avg_danceability,
    round(avg(energy)::DECIMAL(38, 12), 4)::DOUBLE AS avg_energy,
    round((avg(duration_ms) / 1000)::DECIMAL(38, 12), 2)::DOUBLE AS avg_duration_sec,
    round(avg(tempo)::DECIMAL(38, 12), 2)::DOUBLE AS avg_tempo,
    count(*) AS nb_tracks
FROM silver_rows
WHERE decade >= 1920
GROUP BY decade
