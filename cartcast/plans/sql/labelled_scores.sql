-- The distinct scores of train orders, with their median and their label.
-- uses: blend_scores
SELECT DISTINCT s.*, prediction, (add_to_cart_order IS NOT NULL)::INT AS y
FROM model_scores s
JOIN blend_scores USING (order_id, product_id)
JOIN user_orders USING (order_id)
LEFT JOIN train_lines USING (order_id, product_id)
WHERE eval_set = 'train'
