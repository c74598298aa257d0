SELECT strftime(order_purchase_timestamp, '%Y%m')::INTEGER AS year_month,
    date_trunc('month', order_purchase_timestamp)::DATE AS month_start, count(*) AS fact_rows,
    coalesce(sum(price), 0)::DECIMAL(22, 2) AS item_revenue,
    coalesce(sum(price + freight_value), 0)::DECIMAL(22, 2) AS revenue,
    count(DISTINCT customer_id) AS paying_customers,
    revenue::DOUBLE / nullif(paying_customers, 0) AS arpu
FROM clean_orders
LEFT JOIN clean_order_items USING (order_id)
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY year_month, month_start
