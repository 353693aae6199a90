-- Words of the review comments with the scores of the reviews that have them.
WITH reviews AS (
  SELECT DISTINCT ON (order_id, review_id) TRY_CAST(trim(review_score) AS BIGINT) AS score,
         strip_accents(lower(coalesce(review_comment_title, '') || ' ' || coalesce(review_comment_message, ''))) AS text
  FROM order_reviews),
terms AS (SELECT score, unnest(list_distinct(regexp_extract_all(text, '\p{L}+'))) AS term FROM reviews WHERE score IS NOT NULL)
SELECT term, count(*) AS reviews, avg(score) AS avg_score, avg(CASE WHEN score IN (1, 2) THEN 1.0 ELSE 0.0 END) AS low_share FROM terms GROUP BY term
