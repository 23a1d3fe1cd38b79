SELECT id AS artist_id, name AS artist_name, followers AS artist_followers,
    popularity AS artist_popularity, genres AS artist_genres
FROM artists
