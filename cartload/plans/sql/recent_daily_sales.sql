SELECT order_date, count(*) AS orders, sum(total_amount)::DECIMAL(22, 2) AS revenue,
    avg(total_amount) AS avg_order_value, count(DISTINCT customer_id) AS unique_customers
FROM delivery_fact
WHERE order_date >= DATE '2019-02-01' - 30
GROUP BY order_date
