SELECT customer_id, customer_city AS city, customer_state AS state,
    (DATE '2019-02-01' - last_purchase_date::DATE)::INTEGER AS recency, total_orders AS frequency,
    lifetime_value AS monetary, segment AS rfm_segment
FROM load_customer_documents
JOIN clean_customers USING (customer_id)
ORDER BY monetary DESC, customer_id LIMIT 100
