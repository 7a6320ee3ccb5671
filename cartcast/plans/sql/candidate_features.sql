-- All candidates with their label and their 21 features.
-- uses: labelled_candidates, candidate_pair_features
-- uses: user_features, product_features, order_streaks
SELECT
    split,
    order_id,
    product_id,
    user_id,
    y,
    u.* EXCLUDE (user_id),
    order_hour_of_day,
    days_since_prior_order,
    days_since_prior_order / nullif(user_average_days_between_orders, 0) AS days_since_ratio,
    p.* EXCLUDE (product_id),
    up_orders,
    up_orders_ratio,
    up_average_pos_in_cart,
    up_orders_since_last,
    up_delta_hour_vs_last,
    order_dow AS dow,
    up_same_dow_as_last_order,
    order_streak
FROM labelled_candidates
JOIN target_orders USING (order_id, user_id, split)
JOIN candidate_pair_features USING (order_id, product_id, user_id)
JOIN user_features u USING (user_id)
LEFT JOIN product_features p USING (product_id)
LEFT JOIN order_streaks USING (user_id, product_id)
