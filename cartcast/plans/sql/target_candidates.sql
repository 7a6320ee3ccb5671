-- Every target order with each of its candidates, or with nulls if it has none.
-- uses: target_orders, candidate_features
SELECT order_id, t.user_id, t.split, product_id, y, order_streak
FROM target_orders t
LEFT JOIN candidate_features USING (order_id)
