SELECT order_id, order_purchase_timestamp::DATE AS order_date,
    hour(order_purchase_timestamp)::INTEGER AS order_hour, customer_id, order_status,
    order_purchase_timestamp AS purchase_timestamp, order_approved_at AS approved_at,
    order_delivered_customer_date AS delivered_at,
    order_estimated_delivery_date AS estimated_delivery_date, total_amount, payment_type
FROM order_amounts
