WITH lists AS (
    SELECT 'tracks' AS dataset, id_artists AS list_text FROM tracks
    UNION ALL
    SELECT 'artists', genres FROM artists
), examined AS (
    SELECT dataset, list_text, count(*) AS nb_rows,
        regexp_full_match(list_text,
            $$\[( *('[^']*'|"[^"]*") *,)* *(('[^']*'|"[^"]*") *)?\]$$) AS is_proper,
        [item[2:-2] FOR item IN regexp_extract_all(list_text, $$'[^']*'|"[^"]*"$$)
            IF length(item) > 2] AS true_values,
        [item FOR item IN string_split(translate(list_text, '[]''', ''), ', ')
            IF item <> ''] AS items
    FROM lists
    WHERE list_text IS NOT NULL
    GROUP BY dataset, list_text
)
SELECT dataset, list_text, CASE WHEN is_proper THEN 'misread' ELSE 'not_a_list' END AS problem,
    nb_rows, CASE WHEN is_proper THEN len(true_values)::INTEGER END AS nb_true_items
FROM examined
WHERE NOT is_proper OR true_values <> items
