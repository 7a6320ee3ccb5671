-- Hits and three F-scores of each train order's fixed-threshold basket.
-- uses: true_baskets, threshold_baskets
SELECT
    order_id,
    len(list_intersect(predicted, actual)) AS tp,
    len(predicted) - tp AS fp,
    len(actual) - tp AS fn,
    5 * tp / (5 * tp + 4 * fp + fn) AS f_half,
    2 * tp / (2 * tp + fp + fn) AS f1,
    5 * tp / (5 * tp + fp + 4 * fn) AS f2
FROM (
    SELECT order_id, actual, string_split(coalesce(products, 'None'), ' ') AS predicted
    FROM true_baskets
    LEFT JOIN threshold_baskets USING (order_id)
)
