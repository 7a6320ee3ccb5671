-- The loaded order records.
-- uses: delivered_orders
SELECT * EXCLUDE (exported_at) FROM delivered_orders
