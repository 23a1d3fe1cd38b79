-- uses: track_genre_links
WITH shares AS (
    SELECT decade, genre, count(*) AS nb_tracks, avg(popularity) AS avg_popularity,
        count(*) / (SELECT count(*) FROM unique_tracks u WHERE u.decade = l.decade) AS share
    FROM (SELECT DISTINCT * EXCLUDE (artist_id) FROM track_genre_links) l
    WHERE decade >= 1920
    GROUP BY decade, genre
)
SELECT s.*, CASE WHEN s.decade - 10 IN (SELECT decade FROM unique_tracks WHERE decade >= 1920)
    THEN coalesce(p.share, 0) END AS previous_share
FROM shares s
LEFT JOIN shares p ON p.genre = s.genre AND p.decade = s.decade - 10
