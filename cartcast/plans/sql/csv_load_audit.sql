-- How many records each delivered file held, and how many were rejected.
-- uses: delivered_orders, delivered_lines, delivered_products
WITH loaded AS (
    SELECT file_id, line_no, true AS is_loaded FROM delivered_orders
    UNION ALL SELECT file_id, line_no, true FROM delivered_lines
    UNION ALL SELECT file_id, line_no, true FROM delivered_products
)
SELECT
    file_id,
    file_kind,
    count(line_no) AS record_count,
    count(is_loaded) AS accepted,
    record_count - accepted AS rejected,
    min(line_no) FILTER (is_loaded IS NULL) AS first_rejected_line
FROM csv_files
LEFT JOIN delivered_records USING (file_id, file_kind)
LEFT JOIN loaded USING (file_id, line_no)
GROUP BY file_id, file_kind
