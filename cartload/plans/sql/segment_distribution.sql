SELECT customer_segment, count(*) AS customer_count, avg(monetary_value) AS avg_spend
FROM customer_segments
GROUP BY customer_segment
