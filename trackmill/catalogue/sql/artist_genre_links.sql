WITH items AS (
    SELECT id AS artist_id, unnest(string_split(translate(genres, '[]''', ''), ', ')) AS genre
    FROM artists
)
SELECT artist_id, genre, (count(*) OVER (PARTITION BY artist_id))::INTEGER AS nb_genres
FROM (SELECT DISTINCT * FROM items WHERE artist_id IS NOT NULL AND genre <> '')
