-- uses: silver_rows
SELECT artist_name, artist_followers, artist_popularity, artist_id,
    count(*) OVER merged AS nb_ids, count(*) AS nb_tracks,
    (sum(count(*)) OVER merged)::BIGINT AS nb_group_tracks
FROM silver_rows
WHERE artist_name IS NOT NULL
GROUP BY artist_name, artist_followers, artist_popularity, artist_id
WINDOW merged AS (PARTITION BY artist_name, artist_followers, artist_popularity)
QUALIFY nb_ids > 1
