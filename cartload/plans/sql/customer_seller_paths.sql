SELECT customer_id,
    row_number() OVER (PARTITION BY customer_id ORDER BY product_id, seller_id, order_id)::INTEGER
        AS path_rank,
    product_id, seller_id, order_id
FROM purchase_edges
JOIN seller_offers USING (product_id)
QUALIFY path_rank <= 10
