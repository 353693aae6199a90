-- Review rows answered before they were created.
SELECT order_id, review_id, TRY_CAST(review_creation_date AS TIMESTAMP) AS review_creation_date,
       TRY_CAST(review_answer_timestamp AS TIMESTAMP) AS review_answer_timestamp
FROM order_reviews
WHERE TRY_CAST(review_answer_timestamp AS TIMESTAMP) < TRY_CAST(review_creation_date AS TIMESTAMP)
