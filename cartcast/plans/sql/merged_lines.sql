-- The past lines with all deliveries merged in.
-- uses: delivered_lines
SELECT * FROM prior_lines ANTI JOIN delivered_lines USING (order_id, product_id)
UNION ALL BY NAME
SELECT * EXCLUDE (exported_at, file_id, line_no) FROM delivered_lines
QUALIFY row_number() OVER (
    PARTITION BY order_id, product_id ORDER BY exported_at DESC, file_id DESC, line_no DESC
) = 1
