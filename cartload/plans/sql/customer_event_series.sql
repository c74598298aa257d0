SELECT customer_id, date_trunc('minute', event_time) AS minute_start,
    count(DISTINCT event_id) AS event_count, min(event_time) AS first_event_time,
    max(event_time) AS last_event_time,
    row_number() OVER (PARTITION BY customer_id ORDER BY minute_start DESC)::INTEGER AS bucket_rank
FROM customer_events
WHERE customer_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY customer_id, minute_start
