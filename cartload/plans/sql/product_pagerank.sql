SELECT product_id, category, score
FROM product_categories
JOIN pagerank_scores ON graph = 'purchases' AND node = 'Product:' || product_id
ORDER BY score DESC, product_id LIMIT 20
