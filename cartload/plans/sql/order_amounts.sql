-- Each order with the sum of its lines and the type of its first payment.
SELECT o.*,
    coalesce((
        SELECT sum(price + freight_value) FROM clean_order_items WHERE order_id = o.order_id
    ), 0)::DECIMAL(22, 2) AS total_amount,
    coalesce((
        SELECT arg_min(payment_type, row_no) FROM clean_payments WHERE order_id = o.order_id
    ), 'unknown') AS payment_type
FROM clean_orders AS o
