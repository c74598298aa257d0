SELECT row_no, order_id, customer_id, coalesce(order_status, 'unknown') AS order_status,
    CASE WHEN order_purchase_timestamp SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'
        THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S')
    END AS order_purchase_timestamp,
    CASE WHEN order_approved_at SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'
        THEN try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') END AS order_approved_at,
    CASE WHEN order_delivered_carrier_date SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'
        THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S')
    END AS order_delivered_carrier_date,
    CASE WHEN order_delivered_customer_date SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'
        THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S')
    END AS order_delivered_customer_date,
    CASE WHEN order_estimated_delivery_date SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'
        THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S')
    END AS order_estimated_delivery_date
FROM raw_orders
QUALIFY row_no = min(row_no) OVER (PARTITION BY order_id)
