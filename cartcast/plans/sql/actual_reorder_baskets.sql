-- Each train order's true basket, and how much of its cart the candidates reach.
-- uses: true_baskets, labelled_candidates
SELECT *, reachable / nullif(bought, 0) AS candidate_recall
FROM (
    SELECT
        order_id,
        array_to_string(actual, ' ') AS products,
        (SELECT count(DISTINCT product_id) FROM train_lines WHERE order_id = t.order_id) AS bought,
        (SELECT count(*) FROM labelled_candidates WHERE order_id = t.order_id AND y = 1)
            AS reachable
    FROM true_baskets t
)
