SELECT a.customer_id AS customer_1, b.customer_id AS customer_2, product_id
FROM purchase_edges AS a
JOIN purchase_edges AS b USING (product_id)
WHERE a.customer_id <> b.customer_id
ORDER BY customer_1, customer_2, product_id LIMIT 20
