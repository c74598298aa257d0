SELECT o.order_id, o.customer_id, coalesce(l.product_id, 'unknown') AS product_id,
    order_purchase_timestamp, order_status, coalesce(l.price, 0) AS price,
    coalesce(l.freight_value, 0) AS freight_value,
    coalesce(c.customer_state, 'unknown') AS customer_state,
    coalesce(p.category, 'unknown') AS product_category,
    coalesce(r.review_score, 0) AS review_score, payment_type,
    order_purchase_timestamp::DATE AS order_date,
    coalesce(l.price + l.freight_value, 0)::DECIMAL(13, 2) AS total_amount,
    order_delivered_customer_date AS order_delivered_timestamp, order_estimated_delivery_date,
    (order_delivered_customer_date::DATE - order_date)::INTEGER AS delivery_time_days
FROM order_amounts AS o
LEFT JOIN clean_order_items AS l ON l.order_id = o.order_id
LEFT JOIN clean_reviews AS r ON r.order_id = o.order_id
LEFT JOIN clean_customers AS c ON c.customer_id = o.customer_id
LEFT JOIN product_categories AS p ON p.product_id = l.product_id
