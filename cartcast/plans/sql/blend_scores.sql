-- The median of each order and product's usable scores.
SELECT
    order_id,
    product_id,
    len(scores)::INT AS scores_used,
    CASE len(scores)
        WHEN 1 THEN scores[1]
        WHEN 2 THEN (scores[1] + scores[2]) / 2
        WHEN 3 THEN scores[2]
    END AS prediction
FROM (
    SELECT DISTINCT
        order_id,
        product_id,
        list_sort(list_filter([score_a, score_b, score_c], lambda s: s BETWEEN 0 AND 1)) AS scores
    FROM model_scores
)
