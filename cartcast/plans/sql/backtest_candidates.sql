-- Candidates for each user's last three orders with lines, as they stood then.
-- uses: purchases
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY order_number) AS place
    FROM user_orders
),
filled AS (SELECT * FROM placed SEMI JOIN prior_lines USING (order_id)),
replayed AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY place DESC)::INT AS steps_back
    FROM filled
    QUALIFY steps_back <= 3
),
pairs AS (
    SELECT t.order_id, product_id, count(*) AS up_orders, max(h.order_number) AS last_number
    FROM replayed t
    JOIN purchases h ON h.user_id = t.user_id AND h.order_number < t.order_number
    GROUP BY t.order_id, product_id
),
bought AS (SELECT DISTINCT order_id, product_id, 1 AS sign FROM prior_lines),
windows AS (
    SELECT p.order_id, p.product_id, list(coalesce(sign, -1) ORDER BY w.place DESC) AS signs
    FROM pairs p
    JOIN replayed t ON t.order_id = p.order_id
    JOIN filled w ON w.user_id = t.user_id AND t.place - w.place BETWEEN 1 AND 5
    LEFT JOIN bought b ON b.order_id = w.order_id AND b.product_id = p.product_id
    GROUP BY p.order_id, p.product_id
    HAVING count(sign) > 0
)
SELECT
    order_id,
    product_id,
    user_id,
    steps_back,
    coalesce(sign, 0) AS y,
    place AS user_total_orders,
    up_orders,
    place - last_number AS up_orders_since_last,
    (signs[1] * coalesce(list_position(signs, -signs[1]) - 1, len(signs)))::INT AS order_streak
FROM pairs
JOIN replayed USING (order_id)
LEFT JOIN bought USING (order_id, product_id)
LEFT JOIN windows USING (order_id, product_id)
