-- Mean prediction against observed rate, in ten bins.
-- uses: labelled_scores
SELECT
    least(floor(10 * prediction), 9)::INT AS score_bin,
    count(*) AS row_count,
    sum(y)::BIGINT AS positives,
    avg(prediction) AS mean_prediction,
    positives / row_count AS observed_rate
FROM labelled_scores
WHERE prediction IS NOT NULL
GROUP BY score_bin
