SELECT customer_id, count(*) AS order_count, sum(total_amount)::DECIMAL(22, 2) AS lifetime_value
FROM orders_by_customer
GROUP BY customer_id
ORDER BY order_count DESC, customer_id LIMIT 100
