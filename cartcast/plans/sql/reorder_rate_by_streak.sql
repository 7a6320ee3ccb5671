-- How often a train candidate is bought at each streak value.
-- uses: labelled_candidates, order_streaks
SELECT
    coalesce(s.order_streak, 0) AS order_streak,
    count(*) AS candidates,
    sum(y)::BIGINT AS positives,
    positives / candidates AS positive_rate
FROM labelled_candidates
LEFT JOIN order_streaks s USING (user_id, product_id)
WHERE split = 'train'
GROUP BY 1
