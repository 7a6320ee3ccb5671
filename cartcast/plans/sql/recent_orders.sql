-- Each user's last six orders.
SELECT
    user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY order_number DESC, order_id DESC)::INT
        AS recency,
    order_id,
    order_number
FROM user_orders
QUALIFY recency <= 6
