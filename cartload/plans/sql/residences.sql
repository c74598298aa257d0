-- Customers and sellers with a city and a state, and that city, as node ids.
SELECT 'Customer:' || customer_id AS src, 'City:' || customer_city || '|' || customer_state AS dst
FROM clean_customers
WHERE customer_city <> '' AND customer_state <> ''
UNION ALL
SELECT 'Seller:' || seller_id, 'City:' || seller_city || '|' || seller_state
FROM clean_sellers
WHERE seller_city <> '' AND seller_state <> ''
