-- uses: track_items
SELECT id, artist_id, min(place)::INTEGER AS credit_position
FROM track_items
WHERE artist_id <> ''
GROUP BY id, artist_id
