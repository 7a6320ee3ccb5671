-- Each order's chance of holding no reorder.
-- uses: ranked_candidates
SELECT
    order_id,
    count(*)::INT AS kept_products,
    sum(prediction) AS expected_reorders,
    product(1 - prediction) AS p_none
FROM ranked_candidates
GROUP BY order_id
