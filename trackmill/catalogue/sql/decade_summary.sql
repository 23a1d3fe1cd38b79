-- uses: silver_rows
SELECT decade, avg(popularity) AS avg_popularity, avg(danceability) AS avg_danceability,
    avg(energy) AS avg_energy, count(*) AS nb_tracks
FROM silver_rows
GROUP BY decade
