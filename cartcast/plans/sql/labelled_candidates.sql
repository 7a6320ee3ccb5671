-- Every target order with every product that its user has bought.
-- uses: target_orders, pair_totals
SELECT
    order_id,
    product_id,
    user_id,
    split,
    CASE WHEN split = 'train' THEN coalesce(bought, 0) END AS y
FROM target_orders
JOIN pair_totals USING (user_id)
LEFT JOIN (SELECT DISTINCT order_id, product_id, 1 AS bought FROM train_lines)
    USING (order_id, product_id)
