-- Each customer's first purchase date, and their signup date or else that one.
SELECT customer_id, min(order_purchase_timestamp)::DATE AS first_purchase,
    coalesce(signup_date, first_purchase) AS signup
FROM clean_customers
LEFT JOIN clean_orders USING (customer_id)
GROUP BY customer_id, signup_date
