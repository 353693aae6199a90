-- Staged review rows: integer score, parsed dates, blanks kept.
SELECT order_id, review_id,
       TRY_CAST(trim(review_score) AS BIGINT) AS review_score,
       review_comment_title, review_comment_message,
       TRY_CAST(review_creation_date AS TIMESTAMP) AS review_creation_date,
       TRY_CAST(review_answer_timestamp AS TIMESTAMP) AS review_answer_timestamp
FROM order_reviews
