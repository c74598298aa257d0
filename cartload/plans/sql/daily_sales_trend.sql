SELECT *,
    CASE WHEN count(*) OVER ahead = 7 THEN avg(revenue) OVER ahead END AS revenue_ma7,
    CASE WHEN count(*) OVER behind = 7 THEN avg(revenue) OVER behind END AS revenue_ma7_trailing
FROM (
    SELECT order_date, count(DISTINCT order_id) AS orders,
        sum(total_amount)::DECIMAL(22, 2) AS revenue, avg(total_amount) AS avg_order_value
    FROM delivery_fact
    WHERE order_date IS NOT NULL
    GROUP BY order_date
    ORDER BY order_date DESC LIMIT 10000
)
WINDOW ahead AS (ORDER BY order_date DESC ROWS 6 PRECEDING),
    behind AS (ORDER BY order_date ROWS 6 PRECEDING)
