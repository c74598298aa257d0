SELECT edge_type, src, dst, review_id, edge_time, quantity, price, freight_value, review_score
FROM (
    SELECT 'PLACED' AS edge_type, 'Customer:' || customer_id AS src, 'Order:' || order_id AS dst,
        order_purchase_timestamp AS edge_time
    FROM clean_orders
    UNION ALL BY NAME
    SELECT 'CONTAINS' AS edge_type, 'Order:' || order_id AS src, 'Product:' || product_id AS dst,
        count(*) AS quantity, sum(price)::DECIMAL(22, 2) AS price,
        sum(freight_value)::DECIMAL(22, 2) AS freight_value
    FROM ordered_lines
    GROUP BY order_id, product_id
    UNION ALL BY NAME
    SELECT 'SELLS' AS edge_type, 'Seller:' || seller_id AS src, 'Product:' || product_id AS dst,
        count(*) AS quantity, min(order_purchase_timestamp) AS edge_time
    FROM ordered_lines
    GROUP BY seller_id, product_id
    UNION ALL BY NAME
    SELECT 'BELONGS_TO' AS edge_type, 'Product:' || product_id AS src,
        'Category:' || product_category_name AS dst
    FROM clean_products
    UNION ALL BY NAME
    SELECT DISTINCT 'REVIEWED' AS edge_type, 'Customer:' || customer_id AS src,
        'Product:' || product_id AS dst, review_id, review_score, review_creation_date AS edge_time
    FROM ordered_lines
    JOIN clean_reviews USING (order_id)
    UNION ALL BY NAME
    SELECT 'LOCATED_IN' AS edge_type, src, dst FROM residences
)
WHERE src IN (SELECT node_id FROM commerce_graph_nodes)
    AND dst IN (SELECT node_id FROM commerce_graph_nodes)
