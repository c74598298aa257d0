SELECT strftime(order_date, '%Y-%m') AS order_month, count(*) FILTER (NOT is_new) AS rows_before,
    count(*) AS rows_after, sum(total_amount)::DECIMAL(22, 2) AS revenue,
    bool_or(is_new) AS rewritten
FROM (
    SELECT *,
        (order_date >= '2019-01-01' OR order_delivered_timestamp >= '2019-01-01') IS TRUE AS is_new
    FROM delivery_fact
)
GROUP BY order_month
