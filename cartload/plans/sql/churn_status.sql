SELECT customer_id, last_purchase_date, recency_days AS days_since_last_purchase,
    CASE
        WHEN recency_days > 180 THEN 'Churned'
        WHEN recency_days > 90 THEN 'At Risk'
        WHEN recency_days > 30 THEN 'Active'
        ELSE 'Very Active'
    END AS status
FROM customer_segments
