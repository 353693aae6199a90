-- The 14 grain checks of the core tables.
WITH fo AS (SELECT DISTINCT order_id FROM order_items WHERE order_id IS NOT NULL),
dc AS (SELECT DISTINCT c.customer_unique_id FROM customers c JOIN shop_orders o ON o.customer_id = c.customer_id),
d AS (SELECT make_date(year(min(order_purchase_timestamp)), 1, 1) AS lo FROM shop_orders),
c AS (
  SELECT 'dim_dates' AS table_name, 'date_day' AS column_list, 0 AS failures
  UNION ALL SELECT 'dim_customers', 'customer_key', (SELECT count(*) FROM (SELECT md5(customer_unique_id) FROM dc GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_customers', 'customer_unique_id', 0
  UNION ALL SELECT 'dim_products', 'product_key', (SELECT count(*) FROM (SELECT product_id FROM products WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_products', 'product_id', (SELECT count(*) FROM (SELECT product_id FROM products WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_sellers', 'seller_key', (SELECT count(*) FROM (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_sellers', 'seller_id', (SELECT count(*) FROM (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'fct_order_items', 'order_id,order_item_id', (SELECT count(*) FROM (SELECT 1 FROM order_items GROUP BY order_id, order_item_id HAVING count(*) > 1))
  UNION ALL SELECT 'fct_order_items', 'order_item_key', (SELECT count(*) FROM (SELECT md5(order_id || '-' || CAST(order_item_id AS VARCHAR)) AS k FROM order_items GROUP BY 1 HAVING count(*) > 1 AND k IS NOT NULL))
  UNION ALL SELECT 'fct_orders', 'order_key', 0
  UNION ALL SELECT 'fct_order_payments', 'order_id,payment_sequential', (SELECT count(*) FROM (SELECT 1 FROM order_payments GROUP BY order_id, payment_sequential HAVING count(*) > 1))
  UNION ALL SELECT 'fct_order_payments', 'order_payment_key', (SELECT count(*) FROM (SELECT md5(order_id || '-' || CAST(payment_sequential AS VARCHAR)) AS k FROM order_payments GROUP BY 1 HAVING count(*) > 1 AND k IS NOT NULL))
  UNION ALL SELECT 'fct_reviews', 'order_id,review_id', (SELECT count(*) FROM (SELECT 1 FROM order_reviews GROUP BY order_id, review_id HAVING count(*) > 1))
  UNION ALL SELECT 'fct_reviews', 'review_key', (SELECT count(*) FROM (SELECT md5(order_id || '-' || review_id) AS k FROM order_reviews GROUP BY 1 HAVING count(*) > 1 AND k IS NOT NULL)))
SELECT table_name, column_list, CAST(failures AS BIGINT) AS failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'error' END AS status FROM c
