-- uses: page_top_tracks
SELECT (page - 1) * size + position AS position,
    danceability, energy, popularity, decade, name, artist_name
FROM page_top_tracks
WHERE page <= 10
