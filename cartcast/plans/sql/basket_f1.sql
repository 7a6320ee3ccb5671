-- Hits and F1 of each train order's best basket.
-- uses: true_baskets, f1_baskets
SELECT
    order_id,
    len(list_intersect(predicted, actual)) AS tp,
    len(predicted) - tp AS fp,
    len(actual) - tp AS fn,
    2 * tp / (2 * tp + fp + fn) AS f1
FROM (
    SELECT order_id, actual, string_split(coalesce(products, 'None'), ' ') AS predicted
    FROM true_baskets
    LEFT JOIN f1_baskets USING (order_id)
)
