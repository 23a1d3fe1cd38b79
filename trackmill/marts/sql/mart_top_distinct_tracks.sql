-- uses: unique_tracks, artist_names
SELECT id, name, popularity, danceability, energy, tempo, duration_ms, decade, release_date,
    artist_names
FROM unique_tracks
LEFT JOIN artist_names USING (id)
WHERE popularity > 70
ORDER BY popularity DESC, id
LIMIT 1000
