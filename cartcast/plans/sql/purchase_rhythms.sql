-- First purchase, last purchase and longest pause of each user and product.
-- uses: purchases
WITH pauses AS (
    SELECT
        *,
        order_number - 1
            - lag(order_number) OVER (PARTITION BY user_id, product_id ORDER BY order_number)
            AS pause
    FROM (SELECT DISTINCT user_id, product_id, order_id, order_number FROM purchases)
)
SELECT
    user_id,
    product_id,
    count(*) AS purchases,
    min(order_number) AS first_order_number,
    max(order_number) AS last_order_number,
    greatest(max(pause), 0)::BIGINT AS longest_pause
FROM pauses
GROUP BY user_id, product_id
