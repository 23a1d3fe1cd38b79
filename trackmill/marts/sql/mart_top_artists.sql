-- uses: silver_rows
SELECT artist_name, artist_followers, artist_popularity,
    round(avg(popularity)::DECIMAL(38, 12), 2)::DOUBLE AS avg_track_popularity,
    round(avg(danceability)::DECIMAL(38, 12), 4)::DOUBLE AS avg_danceability,
    round(avg(energy)::DECIMAL(38, 12), 4)::DOUBLE AS avg_energy,
    count(*) AS nb_tracks
FROM silver_rows
WHERE artist_name IS NOT NULL
GROUP BY artist_name, artist_followers, artist_popularity
HAVING count(*) >= 5
ORDER BY artist_popularity DESC, artist_name, artist_followers
LIMIT 500
