-- uses: valid_deliveries, artist_history
WITH items AS (
    SELECT DISTINCT delivery_id,
        unnest(string_split(translate(id_artists, '[]''', ''), ', ')) AS artist_id,
        id, exported_at, popularity
    FROM valid_deliveries
)
SELECT items.*, h.name AS artist_name, h.followers AS artist_followers,
    h.popularity AS artist_popularity, h.genres AS artist_genres, h.version_no
FROM items
LEFT JOIN artist_history h ON h.id = artist_id
    AND coalesce(valid_from, '-infinity') <= exported_at
    AND exported_at < coalesce(valid_to, 'infinity')
WHERE artist_id <> ''
