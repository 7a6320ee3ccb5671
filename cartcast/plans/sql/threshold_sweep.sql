-- The mean F1 of the threshold rule at every whole percentage.
-- uses: threshold_outcomes
SELECT
    threshold_pct,
    avg(f1) AS mean_f1,
    coalesce(sum(products), 0)::BIGINT AS predicted_products,
    count(*) FILTER (products = 0) AS none_baskets
FROM (SELECT unnest(range(1, 100))::INT AS threshold_pct)
LEFT JOIN threshold_outcomes USING (threshold_pct)
GROUP BY threshold_pct
