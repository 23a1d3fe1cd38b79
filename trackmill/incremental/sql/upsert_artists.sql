-- uses: artist_versions
SELECT *
FROM artist_versions
QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, update_id DESC) = 1
