-- The 26 declared not-NULL checks with failures and status.
WITH c AS (
  SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS failures FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'order_status', count(*) FILTER (WHERE order_status IS NULL) FROM shop_orders
  UNION ALL SELECT 'customers', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM customers
  UNION ALL SELECT 'customers', 'customer_unique_id', count(*) FILTER (WHERE customer_unique_id IS NULL) FROM customers
  UNION ALL SELECT 'customers', 'customer_state', count(*) FILTER (WHERE customer_state IS NULL) FROM customers
  UNION ALL SELECT 'customers', 'customer_zip_code_prefix', count(*) FILTER (WHERE customer_zip_code_prefix IS NULL) FROM customers
  UNION ALL SELECT 'order_items', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM order_items
  UNION ALL SELECT 'order_items', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM order_items
  UNION ALL SELECT 'order_items', 'price', count(*) FILTER (WHERE price IS NULL) FROM order_items
  UNION ALL SELECT 'order_payments', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM order_payments
  UNION ALL SELECT 'order_payments', 'payment_type', count(*) FILTER (WHERE payment_type IS NULL) FROM order_payments
  UNION ALL SELECT 'order_payments', 'payment_value', count(*) FILTER (WHERE payment_value IS NULL) FROM order_payments
  UNION ALL SELECT 'order_payments', 'payment_installments', count(*) FILTER (WHERE payment_installments IS NULL) FROM order_payments
  UNION ALL SELECT 'order_reviews', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM order_reviews
  UNION ALL SELECT 'order_reviews', 'review_score', count(*) FILTER (WHERE TRY_CAST(trim(review_score) AS BIGINT) IS NULL) FROM order_reviews
  UNION ALL SELECT 'products', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM products
  UNION ALL SELECT 'products', 'product_category_name', count(*) FILTER (WHERE product_category_name IS NULL) FROM products
  UNION ALL SELECT 'products', 'product_name_lenght', count(*) FILTER (WHERE product_name_lenght IS NULL) FROM products
  UNION ALL SELECT 'sellers', 'seller_id', count(*) FILTER (WHERE seller_id IS NULL) FROM sellers
  UNION ALL SELECT 'sellers', 'seller_zip_code_prefix', count(*) FILTER (WHERE seller_zip_code_prefix IS NULL) FROM sellers
  UNION ALL SELECT 'geolocation', 'geolocation_zip_code_prefix', count(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL) FROM geolocation
  UNION ALL SELECT 'geolocation', 'geolocation_lat', count(*) FILTER (WHERE geolocation_lat IS NULL) FROM geolocation
  UNION ALL SELECT 'geolocation', 'geolocation_lng', count(*) FILTER (WHERE geolocation_lng IS NULL) FROM geolocation
  UNION ALL SELECT 'category_translation', 'string_field_0', count(*) FILTER (WHERE string_field_0 IS NULL) FROM category_translation
  UNION ALL SELECT 'category_translation', 'string_field_1', count(*) FILTER (WHERE string_field_1 IS NULL) FROM category_translation)
SELECT table_name, column_name,
       CASE WHEN table_name = 'products' AND column_name IN ('product_category_name', 'product_name_lenght') THEN 'warn' ELSE 'error' END AS severity,
       CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass'
            WHEN table_name = 'products' AND column_name IN ('product_category_name', 'product_name_lenght') THEN 'warn'
            ELSE 'error' END AS status
FROM c
