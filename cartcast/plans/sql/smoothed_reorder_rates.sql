-- Each line's place and smoothed reorder rate within its user, its order and its product.
-- Lines more than 400 places back weigh less than 1e-18 in a rate.
SELECT
    order_id,
    product_id,
    user_id,
    row_number() OVER by_user AS user_place,
    list_reduce(list(flag) OVER by_user, lambda rate, own: 0.9 * rate + 0.1 * own) AS user_rate,
    row_number() OVER by_order AS order_place,
    list_reduce(list(flag) OVER by_order, lambda rate, own: 0.9 * rate + 0.1 * own) AS order_rate,
    row_number() OVER by_product AS product_place,
    list_reduce(list(flag) OVER by_product, lambda rate, own: 0.9 * rate + 0.1 * own)
        AS product_rate
FROM (
    SELECT
        *,
        reordered::DOUBLE AS flag,
        (order_number, order_id, add_to_cart_order, product_id) AS step
    FROM (SELECT DISTINCT * FROM prior_lines)
    JOIN user_orders USING (order_id)
)
WINDOW
    by_user AS (PARTITION BY user_id ORDER BY step ROWS 400 PRECEDING),
    by_order AS (PARTITION BY order_id ORDER BY step ROWS 400 PRECEDING),
    by_product AS (PARTITION BY product_id ORDER BY step ROWS 400 PRECEDING)
