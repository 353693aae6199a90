-- Payment behaviour by customer state, status and payment type.
WITH anchor AS (
  SELECT max(m) AS a FROM (
    SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS m, count(*) AS n
    FROM shop_orders o WHERE o.order_id IN (SELECT order_id FROM order_items) GROUP BY 1) WHERE n >= 100),
dim AS (
  SELECT c.customer_unique_id, arg_max(c.customer_state, (o.order_purchase_timestamp, c.customer_id)) AS state,
         min(o.order_purchase_timestamp) AS first_ts, max(o.order_purchase_timestamp) AS last_ts
  FROM customers c JOIN shop_orders o ON o.customer_id = c.customer_id GROUP BY 1),
status AS (
  SELECT customer_unique_id, state,
         CASE WHEN CAST(date_trunc('month', first_ts) AS DATE) = anchor.a THEN 'new'
              WHEN CAST(last_ts AS DATE) >= anchor.a - INTERVAL 3 MONTH THEN 'active' ELSE 'inactive' END AS st
  FROM dim, anchor WHERE anchor.a IS NOT NULL),
paid AS (
  SELECT p.order_id, p.payment_type, p.payment_installments, p.payment_value, s.customer_unique_id, s.state, s.st
  FROM order_payments p
  JOIN shop_orders o ON o.order_id = p.order_id
  JOIN customers c ON c.customer_id = o.customer_id
  JOIN status s ON s.customer_unique_id = c.customer_unique_id
  WHERE p.order_id IN (SELECT order_id FROM order_items))
SELECT md5(state || '-' || st || '-' || payment_type) AS payment_pref_key, state AS customer_state,
       st AS customer_status, payment_type, count(DISTINCT customer_unique_id) AS number_customers,
       count(DISTINCT order_id) AS count_orders, avg(payment_installments) AS avg_installement,
       CAST(avg(payment_value) AS DOUBLE) AS avg_purchase
FROM paid GROUP BY ALL
