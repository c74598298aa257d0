-- The lines of known orders.
SELECT l.*, customer_id, order_purchase_timestamp
FROM clean_order_items AS l
JOIN clean_orders USING (order_id)
