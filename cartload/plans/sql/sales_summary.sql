SELECT coalesce(sum(orders), 0)::BIGINT AS total_orders,
    coalesce(sum(revenue), 0)::DECIMAL(22, 2) AS total_revenue, avg(avg_order_value) AS avg_basket
FROM daily_sales_trend
