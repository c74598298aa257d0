SELECT strftime(order_date, '%Y%m')::INTEGER AS year_month,
    date_trunc('month', order_date)::DATE AS month_start, count(*) AS fact_rows,
    sum(price)::DECIMAL(22, 2) AS item_revenue, sum(total_amount)::DECIMAL(22, 2) AS revenue,
    count(DISTINCT customer_id) AS paying_customers,
    revenue::DOUBLE / nullif(paying_customers, 0) AS arpu
FROM delivery_fact
WHERE order_date IS NOT NULL
GROUP BY year_month, month_start
