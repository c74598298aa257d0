SELECT customer_id,
    row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id)::INTEGER AS rank,
    product_id, category, score
FROM (
    SELECT mine.customer_id, theirs.product_id, count(*) AS score
    FROM purchase_edges AS mine
    JOIN purchase_edges AS peer
        ON peer.product_id = mine.product_id AND peer.customer_id <> mine.customer_id
    JOIN purchase_edges AS theirs ON theirs.customer_id = peer.customer_id
    GROUP BY mine.customer_id, theirs.product_id
)
ANTI JOIN purchase_edges USING (customer_id, product_id)
JOIN product_categories USING (product_id)
QUALIFY rank <= 10
