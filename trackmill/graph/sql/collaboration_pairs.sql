-- uses: unique_tracks, track_credits
SELECT a.artist_id AS artist_a, b.artist_id AS artist_b, count(*) AS nb_tracks,
    avg(popularity) AS avg_popularity, min(release_year) AS first_year
FROM unique_tracks JOIN track_credits a USING (id) JOIN track_credits b USING (id)
WHERE a.artist_id < b.artist_id
GROUP BY a.artist_id, b.artist_id
