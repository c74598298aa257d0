-- The quick headline figures with the customers counted exactly. Means round in whole cents.
SELECT count(*) AS total_sales, sum(price)::DECIMAL(22, 2) AS total_revenue,
    ((total_revenue * 200)::HUGEINT + total_sales) // (2 * total_sales) * 0.01 AS avg_price,
    count(DISTINCT customer_id) AS unique_customers,
    (sum(review_score) * 200 + total_sales) // (2 * total_sales) * 0.01 AS avg_score
FROM delivery_fact
