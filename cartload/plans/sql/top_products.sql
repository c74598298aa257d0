SELECT product_id, product_category, count(*) AS total_orders,
    sum(total_amount)::DECIMAL(22, 2) AS total_revenue, avg(price) AS avg_price
FROM delivery_fact
GROUP BY product_id, product_category
ORDER BY total_revenue DESC, product_id, product_category LIMIT 20
