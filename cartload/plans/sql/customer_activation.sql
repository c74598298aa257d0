SELECT count(*) AS customers_with_first_order,
    avg(first_purchase - signup) AS avg_days_to_first_order
FROM customer_lifecycles
WHERE first_purchase IS NOT NULL
