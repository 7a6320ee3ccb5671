-- The size and F1 of each train order's basket at each threshold.
-- uses: true_baskets, blend_scores
SELECT
    user_id,
    threshold_pct,
    products,
    2 * len(list_intersect(predicted, actual)) / (len(predicted) + len(actual)) AS f1
FROM (
    SELECT
        t.*,
        count(product_id) AS products,
        coalesce(list(product_id::VARCHAR) FILTER (product_id IS NOT NULL), ['None']) AS predicted
    FROM (SELECT *, unnest(range(1, 100))::INT AS threshold_pct FROM true_baskets) t
    LEFT JOIN blend_scores s ON s.order_id = t.order_id AND s.prediction > t.threshold_pct / 100
    GROUP BY ALL
)
