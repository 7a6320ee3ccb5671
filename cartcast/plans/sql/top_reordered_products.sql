-- Each department's ten most reordered products.
-- uses: product_stats
SELECT
    coalesce(p.department_id, 0) AS department_id,
    row_number() OVER (
        PARTITION BY coalesce(p.department_id, 0) ORDER BY product_reorders DESC, product_id
    )::INT AS place,
    product_id,
    product_name,
    product_reorders,
    product_reorder_rate
FROM products p
JOIN product_stats USING (product_id)
QUALIFY place <= 10
