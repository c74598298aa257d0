SELECT product_id, product_category, count(DISTINCT order_id) AS total_orders,
    sum(total_amount)::DECIMAL(22, 2) AS revenue, avg(r.review_score) AS avg_rating,
    count(review_id) AS review_count
FROM delivery_fact
LEFT JOIN clean_reviews AS r USING (order_id)
GROUP BY product_id, product_category
ORDER BY revenue DESC, product_id, product_category LIMIT 20
