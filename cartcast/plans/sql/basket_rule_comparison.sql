-- The mean F1 of both basket rules and of three baselines.
-- uses: true_baskets, f1_baskets, threshold_baskets, user_product_sets
WITH last_carts AS (
    SELECT user_id, list(DISTINCT product_id)::VARCHAR[] AS items
    FROM purchases
    GROUP BY user_id, order_number
    QUALIFY order_number = max(order_number) OVER (PARTITION BY user_id)
),
offered(basket_rule, order_id, items) AS (
    SELECT 'f1_optimal', order_id, string_split(products, ' ') FROM f1_baskets
    UNION ALL
    SELECT 'threshold', order_id, string_split(products, ' ') FROM threshold_baskets
    UNION ALL
    SELECT 'last_order', order_id, items FROM true_baskets JOIN last_carts USING (user_id)
    UNION ALL
    SELECT 'all_history', order_id, all_products::VARCHAR[]
    FROM true_baskets JOIN user_product_sets USING (user_id)
),
rules(basket_rule) AS (
    VALUES ('f1_optimal'), ('threshold'), ('last_order'), ('all_history'), ('always_none')
),
judged AS (
    SELECT basket_rule, order_id, actual, coalesce(items, ['None']) AS predicted
    FROM (SELECT *, unnest((SELECT list(basket_rule) FROM rules)) AS basket_rule FROM true_baskets)
    LEFT JOIN offered USING (basket_rule, order_id)
)
SELECT
    basket_rule,
    count(order_id) AS order_count,
    avg(2 * len(list_intersect(predicted, actual)) / (len(predicted) + len(actual))) AS mean_f1,
    avg(len(predicted) - list_contains(predicted, 'None')::INT) AS mean_products
FROM rules
LEFT JOIN judged USING (basket_rule)
GROUP BY basket_rule
