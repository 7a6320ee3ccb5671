-- Every scored order's products above the fixed threshold.
-- uses: blend_scores
SELECT
    order_id,
    coalesce(
        string_agg(product_id, ' ' ORDER BY prediction DESC, product_id) FILTER (prediction > 0.22),
        'None'
    ) AS products
FROM blend_scores
GROUP BY order_id
