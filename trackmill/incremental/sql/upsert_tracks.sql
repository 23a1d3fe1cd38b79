-- uses: track_versions
SELECT * EXCLUDE (received_at)
FROM track_versions
QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC, delivery_id DESC) = 1
