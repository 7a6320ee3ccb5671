-- The loaded order-line records.
-- uses: delivered_lines
SELECT * EXCLUDE (exported_at) FROM delivered_lines
