-- Each valid delivery once.
-- uses: valid_records
SELECT DISTINCT * FROM valid_records WHERE delivery_id IS NOT NULL
