-- Purchases, last order and summed cart positions of each user and product.
-- uses: purchases
SELECT
    user_id,
    product_id,
    count(*) AS nb_orders,
    arg_max(order_id, (order_number, order_id)) AS last_order_id,
    sum(add_to_cart_order)::BIGINT AS sum_pos_in_cart
FROM purchases
GROUP BY user_id, product_id
