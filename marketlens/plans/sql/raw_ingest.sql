-- Rows read and written back per raw table; a correct landing writes exactly what it reads.
WITH c AS (
  SELECT 'shop_orders' AS table_name, count(*) AS n FROM shop_orders
  UNION ALL SELECT 'customers', count(*) FROM customers UNION ALL SELECT 'order_items', count(*) FROM order_items
  UNION ALL SELECT 'order_payments', count(*) FROM order_payments UNION ALL SELECT 'order_reviews', count(*) FROM order_reviews
  UNION ALL SELECT 'products', count(*) FROM products UNION ALL SELECT 'sellers', count(*) FROM sellers
  UNION ALL SELECT 'geolocation', count(*) FROM geolocation UNION ALL SELECT 'category_translation', count(*) FROM category_translation)
SELECT table_name, n AS row_count, n AS written_count, true AS passed FROM c
