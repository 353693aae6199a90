-- One review row per order: answered last, then created last, then highest review id.
SELECT review_id, order_id, review_score, review_comment_title, review_comment_message, review_creation_date,
       review_answer_timestamp
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY TRY_CAST(review_answer_timestamp AS TIMESTAMP) DESC NULLS LAST,
                 TRY_CAST(review_creation_date AS TIMESTAMP) DESC NULLS LAST, review_id DESC NULLS LAST) AS rn
      FROM order_reviews WHERE order_id IS NOT NULL)
WHERE rn = 1
