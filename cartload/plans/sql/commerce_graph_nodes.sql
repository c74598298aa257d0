SELECT node_id, split_part(node_id, ':', 1) AS label, * EXCLUDE node_id
FROM (
    SELECT 'Customer:' || customer_id AS node_id, count(order_id) AS total_orders,
        coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS lifetime_value
    FROM clean_customers
    LEFT JOIN order_amounts USING (customer_id)
    GROUP BY customer_id
    UNION ALL BY NAME
    SELECT 'Order:' || order_id AS node_id, total_amount, payment_type FROM order_amounts
    UNION ALL BY NAME
    SELECT 'Product:' || product_id AS node_id, avg(price) AS price_avg
    FROM clean_products
    LEFT JOIN ordered_lines USING (product_id)
    GROUP BY product_id
    UNION ALL BY NAME
    SELECT 'Seller:' || seller_id AS node_id,
        (
            SELECT coalesce(sum(price), 0) FROM ordered_lines WHERE seller_id = s.seller_id
        )::DECIMAL(22, 2) AS total_sales,
        (
            SELECT avg(review_score)
            FROM (SELECT DISTINCT seller_id, order_id FROM ordered_lines)
            JOIN clean_reviews USING (order_id)
            WHERE seller_id = s.seller_id
        ) AS rating_avg
    FROM clean_sellers AS s
    UNION ALL BY NAME
    SELECT 'Category:' || product_category_name AS node_id, count(*) AS product_count
    FROM clean_products
    WHERE product_category_name <> 'sem_categoria'
    GROUP BY product_category_name
    UNION ALL BY NAME
    SELECT DISTINCT dst AS node_id FROM residences
)
