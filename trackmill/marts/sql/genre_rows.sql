-- Each silver row with every non-empty item of its artist's genre list.
-- uses: silver_rows
SELECT *
FROM (
    SELECT unnest(string_split(translate(artist_genres, '[]''', ''), ', ')) AS genre, *
    FROM silver_rows
)
WHERE genre <> ''
