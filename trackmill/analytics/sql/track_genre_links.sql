-- Each unique track with each of its artists and each of that artist's genres.
-- uses: unique_tracks, track_credits, artist_genre_links
SELECT id, decade, popularity, artist_id, genre
FROM unique_tracks JOIN track_credits USING (id) JOIN artist_genre_links USING (artist_id)
