-- Which recent orders held each product.
-- uses: presence_cells
SELECT
    user_id,
    product_id,
    max(presence) FILTER (place = 1) AS recent_1,
    max(presence) FILTER (place = 2) AS recent_2,
    max(presence) FILTER (place = 3) AS recent_3,
    max(presence) FILTER (place = 4) AS recent_4,
    max(presence) FILTER (place = 5) AS recent_5,
    max(presence) FILTER (place = 6) AS recent_6
FROM presence_cells
GROUP BY user_id, product_id
