SELECT * FROM (
    SELECT 'node', 'Customer', count(DISTINCT customer_id) FROM purchase_edges
    UNION ALL SELECT 'node', 'Product', count(DISTINCT product_id) FROM purchase_edges
    UNION ALL SELECT 'edge', 'PURCHASED', count(*) FROM purchase_edges
) AS counts(kind, name, row_count)
WHERE row_count > 0
