-- (buyer id, frequency) pairs found on one side only.
WITH a AS (SELECT customer_id AS value, count(*) AS frequency FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY 1),
b AS (SELECT customer_id AS value, count(*) AS frequency FROM customers WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT 'orders' AS side, value, frequency FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT 'customers', value, frequency FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
