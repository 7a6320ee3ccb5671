-- Every target order with its number of candidates, which may be none.
-- uses: target_orders, labelled_candidates
SELECT order_id, t.user_id, t.split, count(product_id) AS candidates
FROM target_orders t
LEFT JOIN labelled_candidates USING (order_id)
GROUP BY ALL
