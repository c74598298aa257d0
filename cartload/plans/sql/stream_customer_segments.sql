SELECT customer_id, last_purchase_date, frequency, monetary_value, customer_segment
FROM customer_segments
