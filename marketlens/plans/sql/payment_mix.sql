-- Payment-type mix within each customer status.
WITH anchor AS (
  SELECT max(m) AS a FROM (
    SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS m, count(*) AS n
    FROM shop_orders o WHERE o.order_id IN (SELECT order_id FROM order_items) GROUP BY 1) WHERE n >= 100),
dim AS (
  SELECT c.customer_unique_id, min(o.order_purchase_timestamp) AS first_ts, max(o.order_purchase_timestamp) AS last_ts
  FROM customers c JOIN shop_orders o ON o.customer_id = c.customer_id GROUP BY 1),
status AS (
  SELECT customer_unique_id, CASE WHEN CAST(date_trunc('month', first_ts) AS DATE) = anchor.a THEN 'new'
              WHEN CAST(last_ts AS DATE) >= anchor.a - INTERVAL 3 MONTH THEN 'active' ELSE 'inactive' END AS st
  FROM dim, anchor WHERE anchor.a IS NOT NULL),
paid AS (
  SELECT p.order_id, p.payment_type, p.payment_installments, p.payment_value, s.st
  FROM order_payments p JOIN shop_orders o ON o.order_id = p.order_id JOIN customers c ON c.customer_id = o.customer_id
  JOIN status s ON s.customer_unique_id = c.customer_unique_id WHERE p.order_id IN (SELECT order_id FROM order_items)),
g AS (SELECT st, payment_type, count(*) AS n, avg(payment_installments) AS ai, count(DISTINCT order_id) AS k,
             sum(payment_value) AS v FROM paid GROUP BY 1, 2)
SELECT st AS customer_status, payment_type, n AS payments, CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY st) AS share,
       ai AS avg_installments, k AS orders, CAST(v AS DOUBLE) / k AS avg_paid_per_order
FROM g
