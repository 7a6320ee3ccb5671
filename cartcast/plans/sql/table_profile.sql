-- Size, missing values and distinct values of every column of the four input tables.
WITH declared(table_name, column_name, column_position, data_type) AS (
    VALUES
        ('user_orders', 'order_id', 1, 'bigint'),
        ('user_orders', 'user_id', 2, 'bigint'),
        ('user_orders', 'eval_set', 3, 'string'),
        ('user_orders', 'order_number', 4, 'int'),
        ('user_orders', 'order_dow', 5, 'int'),
        ('user_orders', 'order_hour_of_day', 6, 'int'),
        ('user_orders', 'days_since_prior_order', 7, 'double'),
        ('prior_lines', 'order_id', 1, 'bigint'),
        ('prior_lines', 'product_id', 2, 'bigint'),
        ('prior_lines', 'add_to_cart_order', 3, 'int'),
        ('prior_lines', 'reordered', 4, 'int'),
        ('train_lines', 'order_id', 1, 'bigint'),
        ('train_lines', 'product_id', 2, 'bigint'),
        ('train_lines', 'add_to_cart_order', 3, 'int'),
        ('train_lines', 'reordered', 4, 'int'),
        ('products', 'product_id', 1, 'bigint'),
        ('products', 'product_name', 2, 'string'),
        ('products', 'aisle_id', 3, 'bigint'),
        ('products', 'department_id', 4, 'bigint')
),
-- NaN counts as missing, and adding zero makes the two zeros of a double one value.
plain_orders AS (
    SELECT * REPLACE (
        CASE WHEN NOT isnan(days_since_prior_order) THEN days_since_prior_order + 0.0 END
            AS days_since_prior_order
    )
    FROM user_orders
),
texts AS (
    SELECT 'user_orders' AS table_name, COLUMNS(*)::VARCHAR FROM plain_orders
    UNION ALL BY NAME SELECT 'prior_lines' AS table_name, COLUMNS(*)::VARCHAR FROM prior_lines
    UNION ALL BY NAME SELECT 'train_lines' AS table_name, COLUMNS(*)::VARCHAR FROM train_lines
    UNION ALL BY NAME SELECT 'products' AS table_name, COLUMNS(*)::VARCHAR FROM products
),
cells AS (
    SELECT *, 1 AS cell
    FROM texts UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
)
SELECT
    declared.*,
    count(cell) AS row_count,
    count(cell) - count(value) AS missing_count,
    count(DISTINCT value) AS distinct_count
FROM declared
LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
