-- The signed length of the run that reaches the user's newest order with lines.
-- uses: presence_cells
SELECT
    user_id,
    product_id,
    (signs[1] * coalesce(list_position(signs, -signs[1]) - 1, len(signs)))::INT AS order_streak
FROM (
    SELECT user_id, product_id, list(presence ORDER BY place) AS signs
    FROM presence_cells
    GROUP BY user_id, product_id
)
