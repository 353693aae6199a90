-- Mean score and low-score share per category over (review row, line of its order) pairs.
WITH cat AS (
  SELECT p.product_id, t.string_field_1 AS eng FROM products p
  LEFT JOIN category_translation t ON t.string_field_0 = p.product_category_name),
pairs AS (
  SELECT coalesce(cat.eng, 'Uncategorized') AS category_name, TRY_CAST(trim(r.review_score) AS BIGINT) AS s
  FROM order_reviews r JOIN order_items i ON i.order_id = r.order_id LEFT JOIN cat ON cat.product_id = i.product_id)
SELECT category_name, count(*) AS pairs, avg(s) AS avg_score, CAST(count(*) FILTER (WHERE s <= 2) AS DOUBLE) / count(*) AS low_share
FROM pairs WHERE s IS NOT NULL GROUP BY 1
