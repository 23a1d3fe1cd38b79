-- uses: unique_tracks, track_credits
WITH releases AS (
    SELECT id, release_year, line_up,
        trim(regexp_replace(lower(split_part(split_part(nfc_normalize(name), ' - ', 1), ' (', 1)),
            ' +', ' ', 'g'), ' ') AS base_title
    FROM unique_tracks
    JOIN (SELECT id, list(artist_id ORDER BY artist_id) AS line_up FROM track_credits GROUP BY id)
        USING (id)
)
SELECT id, base_title, release_year, first_value(id) OVER same AS original_id,
    first_value(release_year) OVER same AS original_year, count(*) OVER same AS nb_releases
FROM releases
WHERE base_title <> ''
WINDOW same AS (PARTITION BY base_title, line_up ORDER BY release_year, id
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY nb_releases > 1
