-- Persons per month and those who also bought in one of the three months before.
WITH pm AS (
  SELECT DISTINCT c.customer_unique_id AS p, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS m
  FROM shop_orders o JOIN customers c ON c.customer_id = o.customer_id
  WHERE o.order_id IN (SELECT order_id FROM order_items) AND c.customer_unique_id IS NOT NULL)
SELECT a.m AS month_start, count(*) AS active_customers,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM pm b WHERE b.p = a.p AND b.m < a.m AND b.m >= a.m - INTERVAL 3 MONTH)) AS returning_customers,
       CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM pm b WHERE b.p = a.p AND b.m < a.m AND b.m >= a.m - INTERVAL 3 MONTH)) AS DOUBLE) / count(*) AS retention_rate
FROM pm a WHERE a.m IS NOT NULL GROUP BY a.m
