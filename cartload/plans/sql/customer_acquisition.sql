SELECT date_trunc('month', signup)::DATE AS signup_month, count(*) AS new_customers
FROM customer_lifecycles
GROUP BY signup_month
