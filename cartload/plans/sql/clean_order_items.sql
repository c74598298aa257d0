SELECT row_no, order_id,
    CASE WHEN order_item_id SIMILAR TO ' *[+-]?\d{1,9}(\.\d+)? *'
        THEN trunc(order_item_id::DECIMAL(38, 25))::INTEGER END AS order_item_id,
    product_id, seller_id,
    CASE WHEN shipping_limit_date SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'
        THEN try_strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') END AS shipping_limit_date,
    CASE WHEN price SIMILAR TO ' *[+-]?\d{1,9}(\.\d+)? *'
        THEN price::DECIMAL(12, 2) ELSE 0 END AS price,
    CASE WHEN freight_value SIMILAR TO ' *[+-]?\d{1,9}(\.\d+)? *'
        THEN freight_value::DECIMAL(12, 2) ELSE 0 END AS freight_value
FROM (
    SELECT * FROM raw_order_items
    QUALIFY row_no = min(row_no) OVER (PARTITION BY order_id, order_item_id, product_id)
) AS earliest
WHERE CASE WHEN earliest.price SIMILAR TO ' *[+-]?\d{1,9}(\.\d+)? *'
    THEN earliest.price::DECIMAL(38, 25) >= 0 ELSE true END
