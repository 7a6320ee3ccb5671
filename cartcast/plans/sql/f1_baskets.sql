-- Each order's best basket as text.
-- uses: f1_basket_items
SELECT
    order_id,
    string_agg(coalesce(product_id::VARCHAR, 'None'), ' ' ORDER BY position) AS products
FROM f1_basket_items
GROUP BY order_id
