-- uses: artist_versions
WITH candidates AS (
    SELECT *, struct_pack(name, followers, popularity, genres) AS figures
    FROM artist_versions
    QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY update_id DESC) = 1
), changes AS (
    SELECT * FROM candidates
    QUALIFY figures
        IS DISTINCT FROM lag(figures) OVER (PARTITION BY id ORDER BY changed_at NULLS FIRST)
)
SELECT id, (row_number() OVER timeline)::INTEGER AS version_no, name, followers, popularity, genres,
    changed_at AS valid_from, lead(changed_at) OVER timeline AS valid_to,
    lead(changed_at) OVER timeline IS NULL AS is_current
FROM changes
WINDOW timeline AS (PARTITION BY id ORDER BY changed_at NULLS FIRST)
