-- uses: valid_tracks
WITH classed AS (
    SELECT decade, CASE
        WHEN NOT regexp_full_match(release_date, '\d{4}|\d{4}-\d\d|\d{4}-\d\d-\d\d') THEN 'other'
        WHEN release_year = 0 THEN 'impossible'
        WHEN TRY_CAST(left(release_date || '-01-01', 10) AS DATE) IS NULL THEN 'impossible'
        WHEN length(release_date) = 4 THEN 'year'
        WHEN length(release_date) = 7 THEN 'month'
        ELSE 'day' END AS date_form
    FROM valid_tracks
)
SELECT decade, date_form, count(*) AS nb_tracks,
    count(*) / sum(count(*)) OVER (PARTITION BY decade) AS share
FROM classed
GROUP BY decade, date_form
