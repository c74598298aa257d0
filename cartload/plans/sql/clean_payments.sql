SELECT row_no, order_id, coalesce(payment_type, 'not_defined') AS payment_type,
    CASE WHEN payment_installments SIMILAR TO ' *[+-]?\d{1,9}(\.\d+)? *'
        THEN trunc(payment_installments::DECIMAL(38, 25))::INTEGER ELSE 1
    END AS payment_installments,
    CASE WHEN payment_value SIMILAR TO ' *[+-]?\d{1,9}(\.\d+)? *'
        THEN payment_value::DECIMAL(12, 2) ELSE 0 END AS payment_value
FROM (
    SELECT * FROM raw_payments
    QUALIFY row_no = min(row_no) OVER (
        PARTITION BY order_id, payment_type, payment_installments, payment_value)
) AS earliest
WHERE CASE WHEN earliest.payment_value SIMILAR TO ' *[+-]?\d{1,9}(\.\d+)? *'
    THEN earliest.payment_value::DECIMAL(38, 25) >= 0 ELSE true END
