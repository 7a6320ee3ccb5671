-- The train candidates, with every tenth user kept back.
-- uses: labelled_candidates
SELECT * EXCLUDE (split), CASE WHEN user_id % 10 = 0 THEN 'valid' ELSE 'fit' END AS subset
FROM labelled_candidates
WHERE split = 'train'
