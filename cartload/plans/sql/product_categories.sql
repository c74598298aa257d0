-- Each known product with its category as reports show it.
SELECT product_id, coalesce(nullif(product_category_name, 'sem_categoria'), 'unknown') AS category
FROM clean_products
