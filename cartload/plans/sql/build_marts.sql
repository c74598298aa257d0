SELECT mart, row_count, coalesce(line_count, 0)::BIGINT AS line_count,
    coalesce(revenue, 0)::DECIMAL(22, 2) AS revenue
FROM (
    SELECT 'sales_by_state', count(*), sum(total_orders), sum(total_revenue) FROM sales_by_state
    UNION ALL
    SELECT 'sales_by_month', count(*), sum(total_orders), sum(total_revenue) FROM sales_by_month
    UNION ALL
    SELECT 'product_by_category', count(*), sum(total_sales), sum(total_revenue)
    FROM category_metrics
    UNION ALL
    SELECT 'customer_segments', count(*), sum(frequency), sum(monetary_value) FROM customer_segments
) AS totals(mart, row_count, line_count, revenue)
