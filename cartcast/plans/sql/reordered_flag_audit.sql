-- Past lines whose reorder flag contradicts the user's earlier orders.
-- uses: purchases
SELECT DISTINCT
    order_id,
    product_id,
    user_id,
    order_number,
    min(order_number) OVER (PARTITION BY user_id, product_id) AS first_order_number,
    reordered,
    (order_number > first_order_number)::INT AS expected_flag
FROM purchases
QUALIFY reordered != expected_flag
