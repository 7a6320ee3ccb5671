-- The distinct lines of each user's last six orders.
-- uses: recent_orders
SELECT DISTINCT * EXCLUDE (reordered) FROM recent_orders JOIN prior_lines USING (order_id)
