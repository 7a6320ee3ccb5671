-- Each order's split as its rank among the distinct split names.
SELECT order_id, (dense_rank() OVER (ORDER BY eval_set) - 1)::INT AS code, eval_set AS decoded
FROM user_orders
