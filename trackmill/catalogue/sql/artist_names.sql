-- uses: track_credits
SELECT c.id, string_agg(DISTINCT a.name, '; ' ORDER BY a.name) AS artist_names
FROM track_credits c
JOIN artists a ON a.id = c.artist_id
GROUP BY c.id
