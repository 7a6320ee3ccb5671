-- Lines and reorders of every product that was ordered.
SELECT
    product_id,
    count(*) AS product_orders,
    sum(reordered)::BIGINT AS product_reorders,
    product_reorders / product_orders AS product_reorder_rate
FROM prior_lines
GROUP BY product_id
