-- Per tenth of the users, the threshold that is best on all the others.
-- uses: threshold_outcomes
WITH folds AS (
    SELECT ((user_id % 10 + 10) % 10)::INT AS fold, threshold_pct, count(*) AS n, sum(f1) AS total
    FROM threshold_outcomes
    GROUP BY ALL
),
tuned AS (
    SELECT own.*, sum(other.total) / sum(other.n) AS fit_f1
    FROM folds own
    JOIN folds other ON other.threshold_pct = own.threshold_pct AND other.fold != own.fold
    GROUP BY own.fold, own.threshold_pct, own.n, own.total
    QUALIFY fit_f1 >= max(fit_f1) OVER (PARTITION BY own.fold) - 1e-9
)
SELECT fold, valid_orders, threshold_pct, fit_f1, total / n AS valid_f1
FROM (SELECT DISTINCT fold, n AS valid_orders FROM folds)
LEFT JOIN tuned USING (fold)
QUALIFY row_number() OVER (PARTITION BY fold ORDER BY threshold_pct) = 1
