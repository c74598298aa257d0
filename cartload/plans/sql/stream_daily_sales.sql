SELECT order_purchase_timestamp::DATE AS order_date, count(*) AS line_count,
    count(DISTINCT order_id) AS orders, sum(price + freight_value)::DECIMAL(22, 2) AS revenue
FROM clean_order_items
JOIN clean_orders USING (order_id)
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY order_date
