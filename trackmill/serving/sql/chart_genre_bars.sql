-- uses: page_genre_popularity
SELECT (page - 1) * size + position AS position,
    genre, avg_popularity, avg_danceability
FROM page_genre_popularity
WHERE page <= 2
