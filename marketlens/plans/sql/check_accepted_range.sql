-- Rows outside the declared numeric ranges.
WITH c AS (
  SELECT 'order_items' AS table_name, 'price' AS column_name, count(*) FILTER (WHERE price <= 0) AS failures FROM order_items
  UNION ALL SELECT 'order_payments', 'payment_value', count(*) FILTER (WHERE payment_value < 0) FROM order_payments
  UNION ALL SELECT 'order_payments', 'payment_installments', count(*) FILTER (WHERE payment_installments < 0) FROM order_payments
  UNION ALL SELECT 'geolocation', 'geolocation_lat', count(*) FILTER (WHERE geolocation_lat < -90 OR geolocation_lat > 90) FROM geolocation
  UNION ALL SELECT 'geolocation', 'geolocation_lng', count(*) FILTER (WHERE geolocation_lng < -180 OR geolocation_lng > 180) FROM geolocation)
SELECT table_name, column_name, CAST(failures AS BIGINT) AS failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'error' END AS status FROM c
