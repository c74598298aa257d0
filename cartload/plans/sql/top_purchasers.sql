SELECT customer_id, city, state, count(*) AS purchases, sum(price)::DECIMAL(22, 2) AS total_spent
FROM purchase_edges
GROUP BY customer_id, city, state
ORDER BY purchases DESC, customer_id LIMIT 20
