SELECT seller_id, score
FROM clean_sellers
JOIN pagerank_scores ON graph = 'offers' AND node = 'Seller:' || seller_id
ORDER BY score DESC, seller_id LIMIT 10
