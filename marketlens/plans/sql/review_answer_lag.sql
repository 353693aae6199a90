-- Review answer speed per creation month and score.
WITH r AS (
  SELECT TRY_CAST(review_creation_date AS TIMESTAMP) AS c, TRY_CAST(review_answer_timestamp AS TIMESTAMP) AS a,
         TRY_CAST(trim(review_score) AS BIGINT) AS s
  FROM order_reviews),
l AS (SELECT CAST(date_trunc('month', c) AS DATE) AS m, s, date_sub('hour', c, a) AS lag FROM r
      WHERE c IS NOT NULL AND s IS NOT NULL)
SELECT m AS month_start, s AS review_score, count(*) AS reviews, count(lag) AS answered, avg(lag) AS avg_lag_hours,
       CASE WHEN count(lag) > 0 THEN CAST(count(*) FILTER (WHERE lag >= 0 AND lag < 24) AS DOUBLE) / count(lag) END AS within_day_share,
       count(*) FILTER (WHERE lag < 0) AS early_answers
FROM l GROUP BY 1, 2
