SELECT customer_id, customer_state, purchase_count, total_spent,
    total_spent::DOUBLE / orders_with_lines AS avg_order_value, review_count, avg_review_score
FROM (
    SELECT customer_id, customer_state, sum(price + freight_value)::DECIMAL(22, 2) AS total_spent,
        count(DISTINCT order_id) AS orders_with_lines
    FROM sales_lines
    GROUP BY customer_id, customer_state
)
JOIN (
    SELECT customer_id, count(*) AS purchase_count FROM purchase_edges GROUP BY customer_id
) USING (customer_id)
LEFT JOIN (
    SELECT customer_id, count(*) AS review_count, avg(review_score) AS avg_review_score
    FROM clean_reviews
    JOIN clean_orders USING (order_id)
    GROUP BY customer_id
) USING (customer_id)
ORDER BY total_spent DESC, customer_id LIMIT 100
