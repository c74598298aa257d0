SELECT customer_id, order_id, order_purchase_timestamp AS purchase_timestamp, order_status,
    total_amount,
    row_number() OVER (
        PARTITION BY customer_id ORDER BY order_purchase_timestamp DESC NULLS LAST, order_id
    )::INTEGER AS order_rank
FROM order_amounts
WHERE customer_id IS NOT NULL
