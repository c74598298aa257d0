SELECT row_no, review_id, order_id,
    CASE WHEN review_score SIMILAR TO ' *[+-]?\d{1,9}(\.\d+)? *'
        THEN trunc(review_score::DECIMAL(38, 25))::INTEGER END AS review_score,
    coalesce(review_comment_title, '') AS review_comment_title,
    coalesce(review_comment_message, '') AS review_comment_message,
    CASE WHEN review_creation_date SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'
        THEN try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') END AS review_creation_date,
    CASE WHEN review_answer_timestamp SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'
        THEN try_strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S')
    END AS review_answer_timestamp
FROM (
    SELECT * FROM raw_reviews
    QUALIFY row_no = min(row_no) OVER (PARTITION BY review_id)
) AS earliest
WHERE CASE WHEN earliest.review_score SIMILAR TO ' *[+-]?\d{1,9}(\.\d+)? *'
    THEN earliest.review_score::DECIMAL(38, 25) BETWEEN 1 AND 5 ELSE false END
