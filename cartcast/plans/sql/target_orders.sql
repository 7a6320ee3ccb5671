-- The orders to be predicted.
-- uses: clean_orders
SELECT * RENAME (eval_set AS split) FROM clean_orders WHERE eval_set IN ('train', 'test')
