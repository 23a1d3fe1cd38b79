-- uses: track_items
WITH repeated AS (
    SELECT a.id AS artist_id, count(*) AS nb_rows,
        count(DISTINCT struct_pack(name, followers, popularity, genres)) AS nb_versions,
        (SELECT count(*) FROM track_items i WHERE i.artist_id = a.id) AS nb_credits
    FROM artists a
    WHERE a.id IS NOT NULL
    GROUP BY a.id
    HAVING count(*) > 1
)
SELECT *, nb_credits * (nb_rows - 1) AS nb_extra_rows FROM repeated
