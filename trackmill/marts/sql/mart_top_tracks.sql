-- uses: silver_rows
SELECT id, name, popularity, danceability, energy, tempo, duration_ms, decade, artist_name,
    artist_followers, release_date
FROM silver_rows
WHERE popularity > 70
ORDER BY popularity DESC, id, artist_name, artist_followers, name, release_date,
    duration_ms, danceability, energy, tempo
LIMIT 1000
