-- uses: unique_tracks, track_credits, unique_artists
SELECT a.id AS artist_id, a.name AS artist_name, a.followers AS artist_followers,
    a.popularity AS artist_popularity,
    round(avg(t.popularity)::DECIMAL(38, 12), 2)::DOUBLE AS avg_track_popularity,
    round(avg(danceability)::DECIMAL(38, 12), 4)::DOUBLE AS avg_danceability,
    round(avg(energy)::DECIMAL(38, 12), 4)::DOUBLE AS avg_energy,
    count(*) AS nb_tracks
FROM unique_tracks t
JOIN track_credits c USING (id)
JOIN unique_artists a ON a.id = c.artist_id
WHERE a.name IS NOT NULL
GROUP BY a.id, a.name, a.followers, a.popularity
HAVING count(*) >= 5
ORDER BY a.popularity DESC, a.id
LIMIT 500
