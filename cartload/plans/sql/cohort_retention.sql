WITH activity AS (
    SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS month_number,
        count(DISTINCT customer_id) AS active_customers
    FROM (
        SELECT customer_id, date_trunc('month', order_purchase_timestamp)::DATE AS month,
            min(month) OVER (PARTITION BY customer_id) AS cohort_month
        FROM clean_orders
        WHERE customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
    )
    GROUP BY cohort_month, month_number
)
SELECT later.*, first.active_customers AS cohort_size,
    100 * later.active_customers / cohort_size AS retention_rate
FROM activity AS later
JOIN activity AS first ON first.cohort_month = later.cohort_month AND first.month_number = 0
