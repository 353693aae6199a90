-- Order ids with orders but no payment, or payments but no order.
WITH a AS (SELECT DISTINCT order_id FROM shop_orders WHERE order_id IS NOT NULL),
b AS (SELECT DISTINCT order_id FROM order_payments WHERE order_id IS NOT NULL)
SELECT 'a_only' AS side, order_id FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL SELECT 'b_only', order_id FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
