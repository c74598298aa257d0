-- The referrals with a known customer at both ends.
SELECT * FROM customer_referrals
WHERE referrer_id IN (SELECT customer_id FROM raw_customers)
    AND referred_id IN (SELECT customer_id FROM raw_customers)
