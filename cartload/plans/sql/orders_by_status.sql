SELECT order_status, count(*) AS order_count FROM clean_orders GROUP BY order_status
