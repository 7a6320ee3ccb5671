-- Each order's best basket size. Ties go to None, then to the smaller basket.
-- uses: expected_f1_curve
SELECT order_id, kept_products, k AS best_k, with_none, expected_f1
FROM (
    SELECT * FROM expected_f1_curve
    QUALIFY expected_f1 >= max(expected_f1) OVER (PARTITION BY order_id) - 1e-9
)
JOIN none_probability USING (order_id)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY with_none DESC, k) = 1
