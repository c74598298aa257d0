SELECT year_month, product_id, sum(price)::DECIMAL(22, 2) AS total_sales
FROM product_sales
WHERE year_month = '2018-01'
GROUP BY year_month, product_id
ORDER BY total_sales DESC, product_id LIMIT 20
