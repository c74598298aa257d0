SELECT DISTINCT *,
    CASE WHEN customer_id IS NULL OR event_time IS NULL THEN 'rejected' ELSE 'stored' END AS status
FROM customer_events
