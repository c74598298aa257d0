SELECT product_category AS category, count(*) AS sales_count, sum(price)::DECIMAL(22, 2) AS revenue,
    (((revenue * 200)::BIGINT + sales_count) // (2 * sales_count) * 0.01)::DECIMAL(12, 2)
        AS avg_price
FROM delivery_fact
WHERE product_category <> 'unknown'
GROUP BY product_category
ORDER BY revenue DESC, category LIMIT 10
