-- uses: genre_rows
SELECT genre,
    round(avg(popularity)::DECIMAL(38, 12), 2)::DOUBLE AS avg_popularity,
    round(avg(danceability)::DECIMAL(38, 12), 4)::DOUBLE AS avg_danceability,
    round(avg(energy)::DECIMAL(38, 12), 4)::DOUBLE AS avg_energy,
    count(*) AS nb_tracks
FROM genre_rows
GROUP BY genre
HAVING count(*) >= 50
ORDER BY avg_popularity DESC, genre
LIMIT 100
