SELECT l.row_no AS line_row_no, order_id, customer_id, order_status, order_purchase_timestamp,
    customer_city, customer_state, product_id, seller_id, price, freight_value
FROM clean_order_items AS l
JOIN clean_orders USING (order_id)
JOIN clean_customers USING (customer_id)
