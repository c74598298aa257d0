SELECT person_id, first(c.customer_state ORDER BY row_no) AS customer_state,
    max(order_purchase_timestamp) AS last_purchase_date, count(line_row_no) AS frequency,
    sum(price + freight_value)::DECIMAL(22, 2) AS monetary_value,
    (DATE '2019-02-01' - last_purchase_date::DATE)::INTEGER AS recency_days,
    CASE
        WHEN frequency >= 3 AND monetary_value >= 300 THEN 'VIP'
        WHEN frequency >= 2 AND monetary_value >= 150 THEN 'Regular'
        WHEN frequency = 1 THEN 'One-time'
        ELSE 'Low-value'
    END AS customer_segment
FROM (SELECT *, coalesce(customer_unique_id, customer_id) AS person_id FROM clean_customers) AS c
LEFT JOIN sales_lines USING (customer_id)
GROUP BY person_id
HAVING frequency > 0
