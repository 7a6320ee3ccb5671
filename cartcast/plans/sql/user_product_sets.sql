-- Everything each user has bought.
-- uses: purchases
SELECT
    user_id,
    list(DISTINCT product_id ORDER BY product_id) AS all_products,
    count(DISTINCT product_id) AS total_distinct_items
FROM purchases
GROUP BY user_id
