-- All candidates with their features as one list without gaps.
-- uses: candidate_features
SELECT
    order_id,
    product_id,
    user_id,
    split,
    y,
    list_transform(
        [
            user_total_orders, user_total_items, total_distinct_items,
            user_average_days_between_orders, user_average_basket,
            order_hour_of_day, days_since_prior_order, days_since_ratio,
            aisle_id, department_id, product_orders, product_reorders, product_reorder_rate,
            up_orders, up_orders_ratio, up_average_pos_in_cart, up_orders_since_last,
            up_delta_hour_vs_last, dow, up_same_dow_as_last_order::INT, coalesce(order_streak, 0)
        ],
        lambda value: coalesce(value, -1)
    ) AS features
FROM candidate_features
