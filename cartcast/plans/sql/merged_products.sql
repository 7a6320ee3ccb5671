-- The catalogue with all deliveries merged in.
-- uses: delivered_products
SELECT * FROM products ANTI JOIN delivered_products USING (product_id)
UNION ALL BY NAME
SELECT * EXCLUDE (exported_at, file_id, line_no) FROM delivered_products
QUALIFY row_number() OVER (
    PARTITION BY product_id ORDER BY exported_at DESC, file_id DESC, line_no DESC
) = 1
