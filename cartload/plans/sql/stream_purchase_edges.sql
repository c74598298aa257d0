SELECT customer_id, order_id, product_id, price, freight_value, last_row_no FROM purchase_edges
