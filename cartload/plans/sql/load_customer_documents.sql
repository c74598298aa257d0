SELECT customer_id, count(order_id) AS total_orders,
    coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS lifetime_value,
    avg(total_amount) AS avg_order_value, max(order_purchase_timestamp) AS last_purchase_date,
    coalesce(c.signup_date, min(order_purchase_timestamp)::DATE) AS signup_date,
    CASE
        WHEN last_purchase_date >= DATE '2019-02-01' - 90 AND total_orders >= 5 THEN 'Champions'
        WHEN last_purchase_date >= DATE '2019-02-01' - 180 AND total_orders >= 3 THEN 'Loyal'
        ELSE 'At Risk'
    END AS segment,
    CASE WHEN abs(lon) <= 180 AND abs(lat) <= 90 THEN [lon, lat] END AS coordinates,
    coalesce(
        list(
            {
                'order_id': order_id, 'purchase_date': order_purchase_timestamp,
                'total_amount': total_amount, 'status': order_status
            }
            ORDER BY order_purchase_timestamp DESC NULLS LAST, order_id
        ) FILTER (order_id IS NOT NULL),
        []
    ) AS order_history
FROM clean_customers AS c
LEFT JOIN order_amounts USING (customer_id)
GROUP BY customer_id, c.signup_date, lon, lat
