SELECT product_category_name AS category, count(*) AS product_count
FROM clean_products
GROUP BY category
ORDER BY product_count DESC, category LIMIT 10
