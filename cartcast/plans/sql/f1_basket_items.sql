-- The items of each order's best basket. None is a null product at position 0.
-- uses: best_f1_cut
SELECT order_id, product_id, place AS position
FROM ranked_candidates
JOIN best_f1_cut USING (order_id)
WHERE place <= best_k
UNION ALL
SELECT order_id, NULL, 0 FROM best_f1_cut WHERE with_none
