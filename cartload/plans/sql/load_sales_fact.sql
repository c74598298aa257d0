SELECT order_id, customer_id, product_id, order_purchase_timestamp, order_status, price,
    freight_value, customer_state, product_category, review_score, payment_type
FROM delivery_fact
