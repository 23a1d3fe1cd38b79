-- uses: valid_records
SELECT * EXCLUDE (delivery_id, exported_at, received_at)
FROM valid_records
WHERE delivery_id IS NULL
