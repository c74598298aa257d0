SELECT product_id AS product_1, other_product_id AS product_2, co_purchase_count AS frequency
FROM bought_together
ORDER BY frequency DESC, product_1, product_2 LIMIT 20
