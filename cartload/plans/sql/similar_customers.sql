SELECT a.customer_id AS customer_1, b.customer_id AS customer_2,
    count(DISTINCT product_id) AS common_products
FROM purchase_edges AS a
JOIN purchase_edges AS b USING (product_id)
WHERE a.customer_id <> b.customer_id
GROUP BY ALL
ORDER BY common_products DESC, customer_1, customer_2 LIMIT 10
