WITH baskets AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS orders_with_product
    FROM ordered_lines
    JOIN clean_products USING (product_id)
    GROUP BY order_id, product_id
)
SELECT a.product_id, b.product_id AS other_product_id, count(*) AS co_purchase_count,
    count(*) / a.orders_with_product AS confidence
FROM baskets AS a
JOIN baskets AS b USING (order_id)
WHERE a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.orders_with_product
