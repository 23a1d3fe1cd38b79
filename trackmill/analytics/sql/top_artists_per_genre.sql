-- uses: track_genre_links
SELECT genre,
    (row_number() OVER (PARTITION BY genre
        ORDER BY sum(popularity) / count(*) DESC, count(*) DESC, artist_id))::INTEGER AS position,
    artist_id, count(*) AS nb_tracks, avg(popularity) AS avg_track_popularity
FROM track_genre_links
GROUP BY genre, artist_id
HAVING count(*) >= 5
QUALIFY position <= 10
