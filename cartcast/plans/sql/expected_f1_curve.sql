-- The expected F1 of every basket size, with and without None.
-- uses: prefix_hits, none_probability
SELECT
    order_id,
    k,
    unnest([true, false]) AS with_none,
    unnest([beside_none + 2 * p_none / (k + 2), alone]) AS expected_f1
FROM prefix_hits
JOIN none_probability USING (order_id)
