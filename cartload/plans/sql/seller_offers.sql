-- Each known seller with each known product that they sold.
SELECT DISTINCT seller_id, product_id
FROM ordered_lines
JOIN clean_sellers USING (seller_id)
JOIN clean_products USING (product_id)
