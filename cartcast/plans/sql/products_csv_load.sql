-- The loaded catalogue records.
-- uses: delivered_products
SELECT * EXCLUDE (exported_at) FROM delivered_products
