-- The best basket of every order in the submission template.
-- uses: f1_baskets
SELECT order_id, coalesce(b.products, 'None') AS products
FROM submission_template
LEFT JOIN f1_baskets b USING (order_id)
