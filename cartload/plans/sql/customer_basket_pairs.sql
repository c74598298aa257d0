SELECT a.product_id AS product_1, b.product_id AS product_2, a.category AS category_1,
    b.category AS category_2, count(*) AS frequency
FROM purchase_edges AS a
JOIN purchase_edges AS b USING (customer_id)
WHERE a.product_id < b.product_id
GROUP BY ALL
ORDER BY frequency DESC, product_1, product_2 LIMIT 20
