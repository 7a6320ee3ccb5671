-- The well-formed order-line records, with their origin.
-- uses: delivered_records
WITH texts AS (
    SELECT
        *,
        fields[list_position(header, 'order_id')] AS order_id,
        fields[list_position(header, 'product_id')] AS product_id,
        fields[list_position(header, 'add_to_cart_order')] AS add_to_cart_order,
        fields[list_position(header, 'reordered')] AS reordered
    FROM delivered_records
    WHERE file_kind = 'order_lines'
)
SELECT
    exported_at,
    file_id,
    line_no,
    try_cast(t.order_id AS BIGINT) AS order_id,
    try_cast(t.product_id AS BIGINT) AS product_id,
    try_cast(t.add_to_cart_order AS INT) AS add_to_cart_order,
    try_cast(t.reordered AS INT) AS reordered
FROM texts t
WHERE regexp_full_match(t.order_id, '[0-9]+')
    AND try_cast(t.order_id AS BIGINT) IS NOT NULL
    AND regexp_full_match(t.product_id, '[0-9]+')
    AND try_cast(t.product_id AS BIGINT) IS NOT NULL
    AND regexp_full_match(t.add_to_cart_order, '[0-9]+')
    AND try_cast(t.add_to_cart_order AS INT) IS NOT NULL
    AND regexp_full_match(t.reordered, '[0-9]+')
    AND try_cast(t.reordered AS INT) IS NOT NULL
