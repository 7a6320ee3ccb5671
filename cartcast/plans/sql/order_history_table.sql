-- Every past line, with its order's header if that is known.
-- uses: clean_orders
SELECT * FROM prior_lines LEFT JOIN clean_orders USING (order_id)
