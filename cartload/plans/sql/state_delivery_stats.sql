SELECT customer_state, count(DISTINCT customer_id) AS customers, count(*) AS orders,
    sum(total_amount)::DECIMAL(22, 2) AS revenue, avg(total_amount) AS avg_order,
    avg(delivery_time_days) AS avg_delivery_days
FROM delivery_fact
WHERE delivery_time_days IS NOT NULL
GROUP BY customer_state
