-- The product features rebuilt from the tables merged with all deliveries.
-- uses: merged_products, merged_lines, product_stats
WITH rebuilt AS (
    SELECT
        product_id,
        coalesce(c.aisle_id, 0) AS aisle_id,
        coalesce(c.department_id, 0) AS department_id,
        count(order_id) AS product_orders,
        coalesce(sum(reordered), 0)::BIGINT AS product_reorders
    FROM merged_products c
    LEFT JOIN merged_lines USING (product_id)
    GROUP BY ALL
)
SELECT
    r.*,
    coalesce(r.product_reorders / nullif(r.product_orders, 0), 0) AS product_reorder_rate,
    r.product_orders - coalesce(s.product_orders, 0) AS orders_change,
    r.product_reorders - coalesce(s.product_reorders, 0) AS reorders_change
FROM rebuilt r
LEFT JOIN product_stats s USING (product_id)
