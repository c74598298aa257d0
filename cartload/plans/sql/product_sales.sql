SELECT product_id, order_id, strftime(order_purchase_timestamp, '%Y-%m') AS year_month,
    order_purchase_timestamp AS purchase_timestamp, count(*) AS quantity,
    sum(price)::DECIMAL(22, 2) AS price, min(seller_id) AS seller_id
FROM clean_order_items
JOIN clean_orders USING (order_id)
WHERE product_id IS NOT NULL
GROUP BY product_id, order_id, order_purchase_timestamp
