-- uses: track_genre_links
WITH levels AS (
    SELECT id, popularity, artist_id, unnest(['genre_decade', 'genre', 'decade', 'total']) AS grain,
        unnest([genre, genre, NULL, NULL]) AS genre, unnest([decade, NULL, decade, NULL]) AS decade
    FROM track_genre_links
), marked AS (
    SELECT *, row_number() OVER (PARTITION BY grain, genre, decade, id) = 1 AS is_first FROM levels
)
SELECT grain, genre, decade, count(DISTINCT id) AS nb_tracks,
    count(DISTINCT artist_id) AS nb_artists, avg(popularity) FILTER (is_first) AS avg_popularity
FROM marked
GROUP BY grain, genre, decade
