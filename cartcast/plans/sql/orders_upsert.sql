-- The orders after all deliveries.
-- uses: order_versions, clean_orders
SELECT *, 'kept' AS outcome FROM clean_orders ANTI JOIN order_versions USING (order_id)
UNION ALL
SELECT
    * EXCLUDE (file_id, versions),
    CASE WHEN order_id IN (SELECT order_id FROM user_orders) THEN 'updated' ELSE 'inserted' END
FROM order_versions
