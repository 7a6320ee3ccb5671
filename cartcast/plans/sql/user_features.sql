-- The five features of every user with a history.
-- uses: purchases, user_cadence
SELECT
    user_id,
    nb_orders AS user_total_orders,
    count(*) AS user_total_items,
    count(DISTINCT product_id) AS total_distinct_items,
    average_days_between_orders AS user_average_days_between_orders,
    user_total_items / nb_orders AS user_average_basket
FROM purchases
JOIN user_cadence USING (user_id)
GROUP BY user_id, nb_orders, average_days_between_orders
