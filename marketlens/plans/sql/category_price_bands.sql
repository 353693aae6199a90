-- Order lines per English category and price band of 50.
WITH lines AS (
  SELECT coalesce(t.string_field_1, 'Uncategorized') AS category_name,
         CASE WHEN i.price < 0 THEN 0 WHEN i.price >= 500 THEN 11 ELSE CAST(floor(i.price / 50) AS BIGINT) + 1 END AS bucket
  FROM order_items i LEFT JOIN products p USING (product_id) LEFT JOIN category_translation t ON t.string_field_0 = p.product_category_name
  WHERE i.price IS NOT NULL)
SELECT category_name, bucket, CASE WHEN bucket > 0 THEN (bucket - 1) * 50.0 END AS lower_bound,
       CASE WHEN bucket < 11 THEN bucket * 50.0 END AS upper_bound, count(*) AS lines,
       count(*) / sum(count(*)) OVER (PARTITION BY category_name) AS share
FROM lines GROUP BY category_name, bucket
