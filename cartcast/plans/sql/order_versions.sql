-- The newest version of every delivered order.
-- uses: delivered_orders
SELECT
    * EXCLUDE (exported_at, file_id, line_no),
    file_id,
    count(*) OVER (PARTITION BY order_id) AS versions
FROM delivered_orders
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY exported_at DESC, file_id DESC, line_no DESC
) = 1
