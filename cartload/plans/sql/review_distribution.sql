SELECT review_score, count(*) AS review_count,
    (SELECT count(*) FROM clean_reviews) AS total_reviews,
    (SELECT avg(review_score) FROM clean_reviews) AS avg_score,
    (SELECT 100 * avg((review_score >= 4)::INTEGER) FROM clean_reviews) AS positive_pct
FROM clean_reviews
GROUP BY review_score
