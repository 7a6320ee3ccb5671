-- For each order and k, the expectations of 2 TP / (k + T) and of 2 TP / (k + 1 + T).
-- Since 1/m is the integral of s exp(-m s) over ln s, both are integrals of a product over the
-- products. Steps of 1/4 in ln s give them to about 15 digits.
-- uses: ranked_candidates
WITH nodes AS (
    SELECT *, exp(unnest(range(-170, 13)) / 4) AS s FROM ranked_candidates
),
factors AS (
    SELECT *, 1 - prediction + prediction * exp(-s) AS factor FROM nodes
),
terms AS (
    SELECT
        order_id,
        place AS k,
        s,
        s / 2 * exp(-place * s)
            * product(factor) OVER (PARTITION BY order_id, s)
            * sum(prediction * exp(-s) / factor) OVER (PARTITION BY order_id, s ORDER BY place)
            AS term
    FROM factors
)
SELECT order_id, k, sum(term) AS alone, sum(term * exp(-s)) AS beside_none
FROM terms
GROUP BY order_id, k
UNION ALL
SELECT order_id, 0, 0, 0 FROM ranked_candidates WHERE place = 1
