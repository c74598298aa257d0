-- One edge per known customer, order and product, with the amounts of its last line.
SELECT customer_id, order_id, product_id, customer_city AS city, customer_state AS state, category,
    price, freight_value, line_row_no AS last_row_no
FROM sales_lines
JOIN product_categories USING (product_id)
QUALIFY line_row_no = max(line_row_no) OVER (PARTITION BY order_id, product_id)
