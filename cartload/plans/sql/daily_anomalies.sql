SELECT *,
    CASE WHEN abs(avg_amount - avg(avg_amount) OVER ()) > 2 * stddev_samp(avg_amount) OVER ()
        THEN 'ANOMALY' ELSE 'NORMAL' END AS status
FROM (
    SELECT order_date, count(*) AS orders, avg(total_amount) AS avg_amount
    FROM delivery_fact
    WHERE order_date IS NOT NULL
    GROUP BY order_date
)
