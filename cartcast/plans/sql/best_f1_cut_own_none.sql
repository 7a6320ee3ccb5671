-- Each order's best basket size, given its user's own share of orders without a reorder.
-- uses: prefix_hits, none_probability, purchases
WITH shares AS (
    SELECT user_id, avg(no_reorder::INT) AS share
    FROM (
        SELECT user_id, bool_and(reordered != 1) AS no_reorder
        FROM purchases
        WHERE order_number > 1
        GROUP BY user_id, order_id
    )
    GROUP BY user_id
),
choices AS (
    SELECT
        order_id,
        coalesce(share, n.p_none) AS p_none,
        k AS best_k,
        unnest([true, false]) AS with_none,
        unnest([beside_none + 2 * coalesce(share, n.p_none) / (k + 2), alone]) AS expected_f1
    FROM prefix_hits
    JOIN none_probability n USING (order_id)
    LEFT JOIN user_orders USING (order_id)
    LEFT JOIN shares USING (user_id)
)
SELECT *
FROM (
    SELECT * FROM choices
    QUALIFY expected_f1 >= max(expected_f1) OVER (PARTITION BY order_id) - 1e-9
)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY with_none DESC, best_k) = 1
