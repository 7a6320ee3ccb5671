-- The orders table with all deliveries merged in.
-- uses: orders_upsert
SELECT * EXCLUDE (outcome) FROM orders_upsert
