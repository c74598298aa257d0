-- Active customers by state and month, counted exactly.
SELECT coalesce(state, 'all') AS customer_state, coalesce(month, 'all') AS order_month,
    count(*) AS order_count, count(DISTINCT customer_id) AS active_customers
FROM (
    SELECT customer_id, coalesce(customer_state, 'unknown') AS state,
        strftime(order_purchase_timestamp, '%Y-%m') AS month
    FROM clean_orders
    LEFT JOIN clean_customers USING (customer_id)
    WHERE customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
)
GROUP BY CUBE (state, month)
HAVING count(*) > 0
