-- The streaks that differ once the tables are merged with all deliveries.
-- uses: order_streaks, orders_upsert, delivered_lines
WITH recent AS (
    SELECT * FROM orders_upsert
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY order_number DESC, order_id DESC) <= 6
),
lines AS (
    SELECT order_id, product_id FROM prior_lines
    UNION
    SELECT order_id, product_id FROM delivered_lines
),
placed AS (
    SELECT
        user_id,
        product_id,
        dense_rank() OVER (PARTITION BY user_id ORDER BY order_number DESC, order_id DESC) AS place,
        row_number() OVER (
            PARTITION BY user_id, product_id ORDER BY order_number DESC, order_id DESC
        ) AS purchase
    FROM recent
    JOIN lines USING (order_id)
),
renewed AS (
    SELECT
        user_id,
        product_id,
        (CASE WHEN min(place) = 1 THEN count_if(place = purchase) ELSE 1 - min(place) END)::INT
            AS new_streak
    FROM placed
    GROUP BY user_id, product_id
)
SELECT
    user_id,
    product_id,
    CASE
        WHEN order_streak IS NULL THEN 'inserted'
        WHEN new_streak IS NULL THEN 'deleted'
        ELSE 'updated'
    END AS outcome,
    order_streak AS old_streak,
    new_streak
FROM order_streaks
FULL JOIN renewed USING (user_id, product_id)
WHERE order_streak IS DISTINCT FROM new_streak
