-- Each user's order count, mean gap and latest order.
SELECT
    user_id,
    count(*) AS nb_orders,
    avg(days_since_prior_order) FILTER (isfinite(days_since_prior_order))
        AS average_days_between_orders,
    max(order_number) AS last_order_number,
    arg_max(order_id, order_number) AS last_order_id
FROM user_orders
GROUP BY user_id
