SELECT customer_state, count(*) AS sales_count,
    ((sum(review_score)::BIGINT * 200 + sales_count) // (2 * sales_count) * 0.01)::DECIMAL(3, 2)
        AS avg_score,
    sum(price)::DECIMAL(22, 2) AS revenue
FROM delivery_fact
WHERE customer_state <> 'unknown'
GROUP BY customer_state
ORDER BY sales_count DESC, customer_state LIMIT 10
