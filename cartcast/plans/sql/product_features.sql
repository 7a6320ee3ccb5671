-- Every catalogue product with its counts.
-- uses: product_stats
SELECT
    product_id,
    coalesce(aisle_id, 0) AS aisle_id,
    coalesce(department_id, 0) AS department_id,
    coalesce(product_orders, 0) AS product_orders,
    coalesce(product_reorders, 0) AS product_reorders,
    coalesce(product_reorder_rate, 0) AS product_reorder_rate
FROM products
LEFT JOIN product_stats USING (product_id)
