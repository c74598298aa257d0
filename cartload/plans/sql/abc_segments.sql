SELECT product_id, revenue, orders,
    100 * cumulative::DOUBLE / nullif(whole, 0)::DOUBLE AS cumulative_percentage,
    CASE
        WHEN whole = 0 THEN 'C'
        WHEN sign(whole) * (cumulative * 100 - whole * 80) <= 0 THEN 'A'
        WHEN sign(whole) * (cumulative * 100 - whole * 95) <= 0 THEN 'B'
        ELSE 'C'
    END AS segment
FROM (
    SELECT product_id, sum(total_amount)::DECIMAL(22, 2) AS revenue, count(*) AS orders,
        sum(revenue) OVER (ORDER BY revenue DESC) AS cumulative, sum(revenue) OVER () AS whole
    FROM delivery_fact
    GROUP BY product_id
)
