-- How often the inputs break each assumption of the feature build.
-- uses: purchases, clean_orders, target_orders
SELECT 'user_orders' AS table_name, 'unknown_eval_set' AS check_name, count(*) AS violations
FROM user_orders WHERE eval_set NOT IN ('prior', 'train', 'test')
UNION ALL
SELECT 'user_orders', 'clock_out_of_range', count(*)
FROM user_orders WHERE order_dow NOT BETWEEN 0 AND 6 OR order_hour_of_day NOT BETWEEN 0 AND 23
UNION ALL
SELECT 'user_orders', 'missing_gap', count(*)
FROM clean_orders WHERE order_number > 1 AND days_since_prior_order IS NULL
UNION ALL
SELECT 'user_orders', 'broken_numbering', count(*)
FROM (
    SELECT user_id FROM user_orders GROUP BY user_id
    HAVING list(order_number ORDER BY order_number) != range(1, count(*) + 1)
)
UNION ALL
SELECT 'user_orders', 'not_one_target', count(*)
FROM (
    SELECT user_id FROM user_orders GROUP BY user_id
    HAVING count(*) FILTER (eval_set IN ('train', 'test')) != 1
)
UNION ALL
SELECT 'user_orders', 'empty_order', count(*)
FROM user_orders ANTI JOIN prior_lines USING (order_id) WHERE eval_set = 'prior'
UNION ALL
SELECT 'user_orders', 'target_without_history', count(*)
FROM target_orders ANTI JOIN purchases USING (user_id)
UNION ALL
SELECT 'prior_lines', 'repeated_line', count(*) - count(DISTINCT (order_id, product_id))
FROM prior_lines
UNION ALL
SELECT 'prior_lines', 'unknown_order', count(*)
FROM prior_lines ANTI JOIN user_orders USING (order_id)
UNION ALL
SELECT 'prior_lines', 'unknown_product', count(*)
FROM prior_lines ANTI JOIN products USING (product_id)
UNION ALL
SELECT 'train_lines', 'repeated_line', count(*) - count(DISTINCT (order_id, product_id))
FROM train_lines
UNION ALL
SELECT 'train_lines', 'unknown_order', count(*)
FROM train_lines ANTI JOIN user_orders USING (order_id)
UNION ALL
SELECT 'train_lines', 'unknown_product', count(*)
FROM train_lines ANTI JOIN products USING (product_id)
