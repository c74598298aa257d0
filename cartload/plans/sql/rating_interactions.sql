SELECT l.row_no AS line_row_no, review_id, order_id, customer_id, product_id, price,
    coalesce(r.review_score, 3) AS review_score,
    coalesce(r.review_score, 3) * (1 + ln(1 + price::DOUBLE) / 10) AS rating
FROM ordered_lines AS l
LEFT JOIN clean_reviews AS r USING (order_id)
WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
