-- uses: silver_input, artist_dimension
SELECT *
FROM (
    SELECT unnest(string_split(translate(id_artists, '[]''', ''), ', ')) AS artist_id, *
    FROM silver_input
)
LEFT JOIN artist_dimension USING (artist_id)
