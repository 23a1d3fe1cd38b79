-- uses: valid_tracks, track_items, silver_rows
WITH decades AS (
    SELECT decade, count(*) AS nb_valid, count(DISTINCT id) AS nb_ids,
        count(*) - count(id_artists) AS nb_lost
    FROM valid_tracks
    GROUP BY decade
), items AS (
    SELECT decade, place, (SELECT count(*) FROM artists a WHERE a.id = artist_id) AS nb_matches
    FROM track_items
), effects AS (
    SELECT d.*, count(*) FILTER (place > 1) AS nb_extra_items,
        sum(greatest(nb_matches - 1, 0))::BIGINT AS nb_extra_matches,
        count(*) FILTER (nb_matches = 0) AS nb_unmatched
    FROM decades d
    LEFT JOIN items ON items.decade IS NOT DISTINCT FROM d.decade
    GROUP BY ALL
)
SELECT * EXCLUDE (nb_unmatched),
    (SELECT count(*) FROM silver_rows s WHERE s.decade IS NOT DISTINCT FROM e.decade) AS nb_silver,
    nb_unmatched
FROM effects e
