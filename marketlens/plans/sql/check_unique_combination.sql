-- Repeated tuples of the three declared composite keys.
WITH d AS (
  SELECT 'order_payments' AS table_name, 'order_id,payment_sequential' AS column_list, 'error' AS sev, count(*) AS n
  FROM order_payments GROUP BY order_id, payment_sequential HAVING count(*) > 1
  UNION ALL SELECT 'order_reviews', 'order_id,review_id', 'error', count(*) FROM order_reviews GROUP BY order_id, review_id HAVING count(*) > 1
  UNION ALL SELECT 'geolocation', 'geolocation_zip_code_prefix,geolocation_lat,geolocation_lng', 'warn', count(*)
  FROM geolocation GROUP BY geolocation_zip_code_prefix, geolocation_lat, geolocation_lng HAVING count(*) > 1),
t AS (SELECT * FROM (VALUES ('order_payments', 'order_id,payment_sequential', 'error'), ('order_reviews', 'order_id,review_id', 'error'),
      ('geolocation', 'geolocation_zip_code_prefix,geolocation_lat,geolocation_lng', 'warn')) v(table_name, column_list, sev))
SELECT t.table_name, t.column_list, CAST(count(d.n) AS BIGINT) AS failures, CAST(coalesce(sum(d.n - 1), 0) AS BIGINT) AS extra_rows,
       CASE WHEN count(d.n) = 0 THEN 'pass' ELSE t.sev END AS status
FROM t LEFT JOIN d ON d.table_name = t.table_name GROUP BY t.table_name, t.column_list, t.sev
