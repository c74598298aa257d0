SELECT product_category_name AS category,
    avg(product_weight_g) FILTER (product_weight_g <> 0) AS avg_weight, count(*) AS product_count
FROM clean_products
GROUP BY category
ORDER BY avg_weight DESC NULLS LAST, category LIMIT 15
