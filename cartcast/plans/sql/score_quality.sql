-- Log loss, squared error and AUC of each scorer. The AUC comes from the rank sum of positives.
-- uses: labelled_scores
WITH scores AS (
    SELECT
        y,
        unnest(['score_a', 'score_b', 'score_c', 'median']) AS scorer,
        unnest([score_a, score_b, score_c, prediction]) AS score
    FROM labelled_scores
),
ranked AS (
    SELECT
        *,
        least(greatest(score, 0.000001), 0.999999) AS clipped,
        (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM scores
    WHERE score BETWEEN 0 AND 1
    WINDOW rising AS (PARTITION BY scorer ORDER BY score)
)
SELECT
    scorer,
    count(y) AS row_count,
    count(*) FILTER (y = 1) AS positives,
    avg(-ln(CASE WHEN y = 1 THEN clipped ELSE 1 - clipped END)) AS logloss,
    avg((score - y) ** 2) AS brier,
    (sum(y * mid_rank) - positives * (positives + 1) / 2)
        / nullif(positives * (row_count - positives), 0) AS auc
FROM (SELECT unnest(['score_a', 'score_b', 'score_c', 'median']) AS scorer)
LEFT JOIN ranked USING (scorer)
GROUP BY scorer
