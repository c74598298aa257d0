SELECT * EXCLUDE (row_no, review_answer_timestamp)
FROM clean_reviews
WHERE review_score <= 2 AND review_comment_message <> ''
ORDER BY review_id LIMIT 10
