SELECT count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS total_customers,
    count(DISTINCT product_id) AS total_products,
    sum(total_amount)::DECIMAL(22, 2) AS total_revenue, avg(total_amount) AS avg_order_value
FROM delivery_fact
