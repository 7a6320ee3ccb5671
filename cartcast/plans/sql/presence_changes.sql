-- The recent orders at which a product was taken up or dropped.
-- uses: presence_cells
SELECT
    user_id,
    product_id,
    order_number,
    presence,
    coalesce(
        abs(presence - lead(presence) OVER (PARTITION BY user_id, product_id ORDER BY place)), 2
    ) AS presence_change
FROM presence_cells
