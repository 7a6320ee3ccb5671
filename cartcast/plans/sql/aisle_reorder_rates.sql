-- Each aisle's reorder rate beside its department's.
-- uses: product_features
SELECT
    department_id,
    aisle_id,
    count(*) AS product_count,
    count(*) FILTER (product_orders = 0) AS never_ordered,
    sum(product_orders)::BIGINT AS line_count,
    sum(product_reorders)::BIGINT AS reorders,
    coalesce(reorders / nullif(line_count, 0), 0) AS reorder_rate,
    coalesce(sum(reorders) OVER department / nullif(sum(line_count) OVER department, 0), 0)
        AS department_reorder_rate
FROM product_features
GROUP BY department_id, aisle_id
WINDOW department AS (PARTITION BY department_id)
