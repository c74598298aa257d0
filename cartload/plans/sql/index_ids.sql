SELECT kind, id,
    (row_number() OVER (PARTITION BY kind ORDER BY count(*) DESC, id) - 1)::INTEGER AS idx,
    count(*) AS interactions
FROM (
    SELECT 'customer' AS kind, customer_id AS id FROM rating_interactions
    UNION ALL
    SELECT 'product', product_id FROM rating_interactions
)
GROUP BY kind, id
