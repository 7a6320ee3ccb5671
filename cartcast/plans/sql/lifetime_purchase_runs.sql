-- Each user's runs of buying each product, over all their orders with lines.
-- uses: purchases
WITH placed AS (
    SELECT DISTINCT
        user_id,
        product_id,
        dense_rank() OVER (PARTITION BY user_id ORDER BY order_number, order_id) AS place,
        count(DISTINCT order_id) OVER (PARTITION BY user_id) AS newest
    FROM purchases
),
runs AS (
    SELECT user_id, product_id, newest, count(*) AS length, max(place) AS ends_at
    FROM (
        SELECT *, place - row_number() OVER (PARTITION BY user_id, product_id ORDER BY place) AS run
        FROM placed
    )
    GROUP BY user_id, product_id, newest, run
)
SELECT
    user_id,
    product_id,
    sum(length)::BIGINT AS purchase_orders,
    count(*) AS runs,
    max(length) AS longest_run,
    coalesce(max(length) FILTER (ends_at = newest), max(ends_at) - newest) AS current_streak
FROM runs
GROUP BY user_id, product_id, newest
