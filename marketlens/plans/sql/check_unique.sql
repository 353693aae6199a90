-- Repeated values of the four declared single-column keys.
SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, order_id AS value, count(*) AS occurrences
FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL SELECT 'customers', 'customer_id', customer_id, count(*) FROM customers WHERE customer_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'products', 'product_id', product_id, count(*) FROM products WHERE product_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'sellers', 'seller_id', seller_id, count(*) FROM sellers WHERE seller_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
