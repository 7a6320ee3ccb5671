-- What each train order reordered, as a list of items.
SELECT
    order_id,
    user_id,
    coalesce(
        (list(DISTINCT product_id ORDER BY product_id) FILTER (reordered = 1))::VARCHAR[], ['None']
    ) AS actual
FROM user_orders
LEFT JOIN train_lines USING (order_id)
WHERE eval_set = 'train'
GROUP BY order_id, user_id
