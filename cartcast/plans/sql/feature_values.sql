-- One row per candidate and feature.
-- uses: candidate_features
SELECT *
FROM (
    SELECT split, y, COLUMNS(* EXCLUDE (split, order_id, product_id, user_id, y))::DOUBLE
    FROM candidate_features
)
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (split, y))))
