-- Dangling child values of the six declared references.
SELECT 'order_items' AS child_table, 'order_id' AS child_column, order_id AS value, count(*) AS child_rows, 'error' AS severity
FROM order_items WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL) GROUP BY order_id
UNION ALL SELECT 'order_payments', 'order_id', order_id, count(*), 'error' FROM order_payments
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL) GROUP BY order_id
UNION ALL SELECT 'order_reviews', 'order_id', order_id, count(*), 'error' FROM order_reviews
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL) GROUP BY order_id
UNION ALL SELECT 'customers', 'customer_zip_code_prefix', customer_zip_code_prefix, count(*), 'warn' FROM customers
WHERE customer_zip_code_prefix IS NOT NULL AND customer_zip_code_prefix NOT IN
  (SELECT geolocation_zip_code_prefix FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL) GROUP BY 3
UNION ALL SELECT 'sellers', 'seller_zip_code_prefix', seller_zip_code_prefix, count(*), 'warn' FROM sellers
WHERE seller_zip_code_prefix IS NOT NULL AND seller_zip_code_prefix NOT IN
  (SELECT geolocation_zip_code_prefix FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL) GROUP BY 3
UNION ALL SELECT 'products', 'product_category_name', product_category_name, count(*), 'warn' FROM products
WHERE product_category_name IS NOT NULL AND product_category_name NOT IN
  (SELECT string_field_0 FROM category_translation WHERE string_field_0 IS NOT NULL) GROUP BY 3
