-- Each user's last six orders with their carts.
-- uses: recent_orders
WITH carts AS (
    SELECT order_id, list(product_id ORDER BY add_to_cart_order, product_id) AS cart
    FROM (SELECT DISTINCT * FROM prior_lines)
    GROUP BY order_id
)
SELECT r.*, coalesce(cart, []) AS cart FROM recent_orders r LEFT JOIN carts USING (order_id)
