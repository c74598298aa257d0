SELECT a.product_id AS product_1, b.product_id AS product_2, a.category AS category_1,
    b.category AS category_2, count(DISTINCT customer_id) AS common_customers
FROM purchase_edges AS a
JOIN purchase_edges AS b USING (customer_id)
WHERE a.product_id < b.product_id
GROUP BY ALL
HAVING common_customers > 5
ORDER BY common_customers DESC, product_1, product_2 LIMIT 20
