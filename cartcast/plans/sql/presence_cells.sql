-- Every recently bought product against every recent order with lines, newest order first.
-- uses: recent_order_lines
WITH kept AS (
    SELECT DISTINCT
        user_id,
        order_id,
        order_number,
        dense_rank() OVER (PARTITION BY user_id ORDER BY recency) AS place
    FROM recent_order_lines
)
SELECT
    user_id,
    product_id,
    kept.order_number,
    place,
    CASE WHEN recency IS NULL THEN -1 ELSE 1 END AS presence
FROM kept
JOIN (SELECT DISTINCT user_id, product_id FROM recent_order_lines) USING (user_id)
LEFT JOIN recent_order_lines USING (user_id, order_id, product_id)
