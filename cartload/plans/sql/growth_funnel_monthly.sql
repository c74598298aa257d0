SELECT month_start, coalesce(new_customers, 0) AS new_customers,
    coalesce(activated, 0) AS activated_customers, coalesce(returned, 0) AS returning_customers,
    coalesce(revenue, 0) AS revenue, coalesce(referred, 0) AS referrals
FROM (SELECT signup_month AS month_start, new_customers FROM customer_acquisition)
FULL JOIN (
    SELECT date_trunc('month', first_purchase)::DATE AS month_start, count(*) AS activated
    FROM customer_lifecycles
    GROUP BY month_start
) USING (month_start)
FULL JOIN (
    SELECT date_trunc('month', order_purchase_timestamp)::DATE AS month_start,
        count(DISTINCT customer_id) AS returned
    FROM clean_orders
    JOIN customer_lifecycles USING (customer_id)
    WHERE first_purchase < month_start
    GROUP BY month_start
) USING (month_start)
FULL JOIN monthly_arpu USING (month_start)
FULL JOIN (
    SELECT date_trunc('month', referred_at)::DATE AS month_start, count(*) AS referred
    FROM known_referrals
    GROUP BY month_start
) USING (month_start)
WHERE month_start IS NOT NULL
