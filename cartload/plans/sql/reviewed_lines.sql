SELECT l.row_no AS line_row_no, review_id, order_id, product_id, product_category_name, price,
    review_score
FROM clean_order_items AS l
JOIN clean_products USING (product_id)
LEFT JOIN clean_reviews USING (order_id)
