-- Each order's products above the probability floor, likeliest first.
-- uses: blend_scores
SELECT
    order_id,
    product_id,
    prediction,
    row_number() OVER (PARTITION BY order_id ORDER BY prediction DESC, product_id)::INT AS place
FROM blend_scores
WHERE prediction > 0.01
