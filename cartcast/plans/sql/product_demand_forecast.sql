-- The purchases to expect of each product.
-- uses: blend_scores, f1_basket_items
SELECT
    product_id,
    count(*) AS scored_orders,
    sum(prediction) AS expected_orders,
    sqrt(sum(prediction * (1 - prediction))) AS std_orders,
    count(position) AS basket_orders
FROM blend_scores
LEFT JOIN f1_basket_items USING (order_id, product_id)
WHERE prediction IS NOT NULL
GROUP BY product_id
