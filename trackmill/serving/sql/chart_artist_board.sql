-- uses: page_top_artists
SELECT (page - 1) * size + position AS position,
    artist_name, artist_popularity, artist_followers, nb_tracks, avg_track_popularity
FROM page_top_artists
WHERE page <= 2
