-- Orders, basket size and reorder rate by weekday and hour.
-- uses: purchases
SELECT
    order_dow,
    order_hour_of_day,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT user_id) AS user_count,
    count(*) AS line_count,
    line_count / order_count AS average_basket,
    sum(reordered) / line_count AS reorder_rate
FROM purchases
GROUP BY order_dow, order_hour_of_day
