WITH met AS (
    SELECT row_number() OVER (ORDER BY o.row_no, l.row_no) AS place, l.row_no AS line_row_no,
        order_id, customer_id, product_id, price, freight_value
    FROM (SELECT * FROM clean_orders ORDER BY row_no LIMIT 100) AS o
    JOIN clean_order_items AS l USING (order_id)
), chosen AS (
    SELECT * FROM met
    WHERE customer_id IN (
        SELECT customer_id FROM met WHERE customer_id IS NOT NULL
        GROUP BY customer_id ORDER BY min(place) LIMIT 100
    ) AND product_id IN (
        SELECT product_id FROM met WHERE product_id IS NOT NULL
        GROUP BY product_id ORDER BY min(place) LIMIT 100
    )
    ORDER BY place LIMIT 200
)
SELECT * EXCLUDE place FROM chosen
WHERE customer_id IN (SELECT customer_id FROM clean_customers)
    AND product_id IN (SELECT product_id FROM clean_products)
