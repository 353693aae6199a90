-- One row per review row; the order key only when the order has lines.
WITH w AS (SELECT DISTINCT order_id FROM order_items WHERE order_id IS NOT NULL)
SELECT md5(r.order_id || '-' || r.review_id) AS review_key, r.order_id, r.review_id,
       CASE WHEN w.order_id IS NOT NULL THEN md5(r.order_id) END AS order_key,
       TRY_CAST(trim(r.review_score) AS BIGINT) AS review_score, r.review_comment_title, r.review_comment_message,
       TRY_CAST(r.review_creation_date AS TIMESTAMP) AS review_creation_date,
       TRY_CAST(r.review_answer_timestamp AS TIMESTAMP) AS review_answer_timestamp
FROM order_reviews r LEFT JOIN w ON w.order_id = r.order_id
