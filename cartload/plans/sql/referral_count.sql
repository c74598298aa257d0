SELECT count(*) AS total_referrals, count(DISTINCT (referrer_id, referred_id)) AS distinct_referrals
FROM known_referrals
