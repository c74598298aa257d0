SELECT customer_state, count(*) AS total_orders,
    count(*) FILTER (order_delivered_timestamp <= order_estimated_delivery_date)
        AS on_time_deliveries,
    100 * on_time_deliveries / total_orders AS on_time_rate
FROM delivery_fact
WHERE order_delivered_timestamp IS NOT NULL
GROUP BY customer_state
