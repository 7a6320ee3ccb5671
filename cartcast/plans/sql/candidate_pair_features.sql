-- The user's past with each candidate product.
-- uses: target_orders, pair_totals, user_cadence
SELECT
    t.order_id,
    p.product_id,
    t.user_id,
    p.nb_orders AS up_orders,
    p.nb_orders / c.nb_orders AS up_orders_ratio,
    p.sum_pos_in_cart / p.nb_orders AS up_average_pos_in_cart,
    c.nb_orders - latest.order_number AS up_orders_since_last,
    least(
        abs(t.order_hour_of_day - latest.order_hour_of_day),
        24 - abs(t.order_hour_of_day - latest.order_hour_of_day)
    ) AS up_delta_hour_vs_last,
    t.order_dow = latest.order_dow AS up_same_dow_as_last_order
FROM target_orders t
JOIN pair_totals p ON p.user_id = t.user_id
JOIN user_cadence c ON c.user_id = t.user_id
JOIN user_orders latest ON latest.order_id = p.last_order_id
