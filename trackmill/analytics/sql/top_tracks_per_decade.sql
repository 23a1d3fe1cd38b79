-- uses: unique_tracks, artist_names
SELECT decade, (rank() OVER (PARTITION BY decade ORDER BY popularity DESC))::INTEGER AS track_rank,
    id, name, popularity, artist_names
FROM unique_tracks
LEFT JOIN artist_names USING (id)
WHERE decade >= 1920
QUALIFY track_rank <= 10
