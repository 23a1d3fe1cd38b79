-- uses: artist_genre_links
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY genre) AS size FROM artist_genre_links)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS nb_artists,
    count(*) / (a.size + b.size - count(*)) AS jaccard,
    count(*) * (SELECT count(DISTINCT artist_id) FROM sized) / (a.size * b.size) AS lift
FROM sized a
JOIN sized b ON a.artist_id = b.artist_id AND a.genre < b.genre
GROUP BY a.genre, b.genre, a.size, b.size
