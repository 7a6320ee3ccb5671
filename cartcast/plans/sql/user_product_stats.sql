-- The totals of each user and product, with both ids packed into one.
-- uses: pair_totals
SELECT
    user_id,
    product_id,
    CASE
        WHEN product_id BETWEEN 0 AND 99999
        THEN try_cast(user_id::HUGEINT * 100000 + product_id AS BIGINT)
    END AS pair_key,
    nb_orders,
    last_order_id,
    sum_pos_in_cart
FROM pair_totals
