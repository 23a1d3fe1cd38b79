SELECT * FROM artists
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY followers DESC, popularity DESC, name, genres) = 1
