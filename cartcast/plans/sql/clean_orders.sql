-- The orders, with null for a gap that is not finite.
SELECT * REPLACE (
    CASE WHEN isfinite(days_since_prior_order) THEN days_since_prior_order END
        AS days_since_prior_order
)
FROM user_orders
