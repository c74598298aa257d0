SELECT order_date, count(*) AS total_orders, sum(total_amount)::DECIMAL(22, 2) AS revenue
FROM orders_by_date
WHERE order_date BETWEEN '2018-01-01' AND '2018-12-31'
GROUP BY order_date
