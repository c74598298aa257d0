SELECT product_category_name, count(*) AS total_sales, sum(price)::DECIMAL(22, 2) AS total_revenue,
    avg(price) AS avg_price, avg(review_score) AS avg_rating
FROM reviewed_lines
WHERE product_category_name <> 'sem_categoria'
GROUP BY product_category_name
