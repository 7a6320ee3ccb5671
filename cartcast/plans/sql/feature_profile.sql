-- Gaps, range, moments and label correlation of every feature in each split.
-- uses: feature_values
SELECT
    split,
    feature,
    count(*) AS row_count,
    count(*) - count(value) AS missing_count,
    min(value) AS min_value,
    max(value) AS max_value,
    avg(value) AS mean_value,
    stddev_pop(value) AS std_value,
    CASE
        WHEN min_value < max_value AND count(DISTINCT y) FILTER (value IS NOT NULL) > 1
        THEN corr(value, y)
    END AS label_correlation
FROM feature_values
GROUP BY split, feature
