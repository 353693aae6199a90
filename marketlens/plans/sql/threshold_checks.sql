-- Checks with a row filter and limits for a warning and an error of their own.
WITH failed AS (
  SELECT 'delivered_has_date' AS check_name, order_delivered_customer_date IS NULL AS bad, 0 AS warn, 50 AS err FROM shop_orders WHERE order_status = 'delivered'
  UNION ALL SELECT 'delivered_after_carrier', order_delivered_customer_date < order_delivered_carrier_date, 100, 1000 FROM shop_orders WHERE order_status = 'delivered'
  UNION ALL SELECT 'card_installments', payment_installments < 1, 0, 10 FROM order_payments WHERE payment_type = 'credit_card'
  UNION ALL SELECT 'listed_weight', product_weight_g <= 0, 0, 100 FROM products WHERE product_category_name IS NOT NULL
  UNION ALL SELECT 'zip_known', customer_zip_code_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL), 10, 50
  FROM customers WHERE customer_state = 'SP')
SELECT check_name, count(*) AS rows_checked, count(*) FILTER (bad) AS failures,
       CASE WHEN count(*) FILTER (bad) > max(err) THEN 'error' WHEN count(*) FILTER (bad) > max(warn) THEN 'warn' ELSE 'pass' END AS status
FROM failed GROUP BY check_name
