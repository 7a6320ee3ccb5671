-- Each purchase once, with who made it and when.
-- uses: purchases
SELECT DISTINCT * EXCLUDE (eval_set, days_since_prior_order) FROM purchases
