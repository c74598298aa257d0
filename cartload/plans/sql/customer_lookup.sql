SELECT request_id, rank, customer_id,
    CASE WHEN purchases IS NULL THEN 'unknown' WHEN purchases = 0 THEN 'no_purchases' ELSE 'found'
    END AS status,
    purchases, best.product_id AS recommended_product_id, category, score
FROM lookup_requests
LEFT JOIN (
    SELECT customer_id, count(order_id) AS purchases
    FROM clean_customers
    LEFT JOIN purchase_edges USING (customer_id)
    GROUP BY customer_id
) USING (customer_id)
LEFT JOIN (SELECT * FROM graph_recommendations WHERE rank <= 5) AS best USING (customer_id)
