SELECT date_trunc('minute', event_time) AS minute_start, count(DISTINCT event_id) AS event_count,
    count(DISTINCT customer_id) AS active_customers
FROM customer_events
WHERE customer_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY minute_start
