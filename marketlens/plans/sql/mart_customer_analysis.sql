-- Each person labelled new, active or inactive against the reporting month.
WITH anchor AS (
  SELECT max(m) AS a FROM (
    SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS m, count(*) AS n
    FROM shop_orders o WHERE o.order_id IN (SELECT order_id FROM order_items) GROUP BY 1) WHERE n >= 100),
pairs AS (
  SELECT c.customer_id, c.customer_unique_id, c.customer_state, o.order_purchase_timestamp AS ts
  FROM customers c JOIN shop_orders o ON o.customer_id = c.customer_id),
dim AS (
  SELECT customer_unique_id, arg_max(customer_state, (ts, customer_id)) AS customer_state,
         min(ts) AS first_order_date, max(ts) AS last_order_date
  FROM pairs GROUP BY customer_unique_id)
SELECT md5(customer_unique_id) AS customer_key, customer_state, first_order_date, last_order_date,
       CASE WHEN CAST(date_trunc('month', first_order_date) AS DATE) = anchor.a THEN 'new'
            WHEN CAST(last_order_date AS DATE) >= anchor.a - INTERVAL 3 MONTH THEN 'active'
            ELSE 'inactive' END AS customer_status
FROM dim, anchor WHERE anchor.a IS NOT NULL
