SELECT review_id AS _id, review_id, r.order_id, customer_id, review_score,
    nullif(review_comment_title, '') AS review_comment_title,
    nullif(review_comment_message, '') AS review_comment_message, review_creation_date,
    l.product_id,
    CASE WHEN l.row_no IS NOT NULL THEN coalesce(category, 'unknown') END AS product_category,
    price, order_status AS delivery_status
FROM clean_reviews AS r
LEFT JOIN clean_orders AS o ON o.order_id = r.order_id
LEFT JOIN (
    SELECT * FROM clean_order_items QUALIFY row_no = min(row_no) OVER (PARTITION BY order_id)
) AS l ON l.order_id = o.order_id
LEFT JOIN product_categories AS p ON p.product_id = l.product_id
