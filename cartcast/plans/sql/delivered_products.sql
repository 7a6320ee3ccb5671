-- The well-formed catalogue records, with their origin.
-- uses: delivered_records
WITH texts AS (
    SELECT
        *,
        fields[list_position(header, 'product_id')] AS product_id,
        fields[list_position(header, 'product_name')] AS product_name,
        fields[list_position(header, 'aisle_id')] AS aisle_id,
        fields[list_position(header, 'department_id')] AS department_id
    FROM delivered_records
    WHERE file_kind = 'products'
)
SELECT
    exported_at,
    file_id,
    line_no,
    try_cast(t.product_id AS BIGINT) AS product_id,
    nullif(t.product_name, '') AS product_name,
    try_cast(t.aisle_id AS BIGINT) AS aisle_id,
    try_cast(t.department_id AS BIGINT) AS department_id
FROM texts t
WHERE regexp_full_match(t.product_id, '[0-9]+')
    AND try_cast(t.product_id AS BIGINT) IS NOT NULL
    AND t.product_name IS NOT NULL
    AND regexp_full_match(t.aisle_id, '[0-9]*')
    AND try_cast('0' || t.aisle_id AS BIGINT) IS NOT NULL
    AND regexp_full_match(t.department_id, '[0-9]*')
    AND try_cast('0' || t.department_id AS BIGINT) IS NOT NULL
