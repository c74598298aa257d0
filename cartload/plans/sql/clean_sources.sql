SELECT table_name, rows_before, rows_before - distinct_keys AS repeats_removed,
    distinct_keys - rows_after AS invalid_removed, rows_after
FROM (
    SELECT 'orders', (SELECT count(*) FROM raw_orders),
        (SELECT count(*) FROM (SELECT DISTINCT order_id FROM raw_orders)),
        (SELECT count(*) FROM clean_orders)
    UNION ALL
    SELECT 'customers', (SELECT count(*) FROM raw_customers),
        (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM raw_customers)),
        (SELECT count(*) FROM clean_customers)
    UNION ALL
    SELECT 'products', (SELECT count(*) FROM raw_products),
        (SELECT count(*) FROM (SELECT DISTINCT product_id FROM raw_products)),
        (SELECT count(*) FROM clean_products)
    UNION ALL
    SELECT 'order_items', (SELECT count(*) FROM raw_order_items),
        (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id, product_id
            FROM raw_order_items)),
        (SELECT count(*) FROM clean_order_items)
    UNION ALL
    SELECT 'reviews', (SELECT count(*) FROM raw_reviews),
        (SELECT count(*) FROM (SELECT DISTINCT review_id FROM raw_reviews)),
        (SELECT count(*) FROM clean_reviews)
    UNION ALL
    SELECT 'payments', (SELECT count(*) FROM raw_payments),
        (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE row_no FROM raw_payments)),
        (SELECT count(*) FROM clean_payments)
    UNION ALL
    SELECT 'sellers', (SELECT count(*) FROM raw_sellers),
        (SELECT count(*) FROM (SELECT DISTINCT seller_id FROM raw_sellers)),
        (SELECT count(*) FROM clean_sellers)
) AS counts(table_name, rows_before, distinct_keys, rows_after)
