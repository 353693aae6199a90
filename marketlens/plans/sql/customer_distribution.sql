-- Customer counts and shares by state and by status for the reporting month.
WITH anchor AS (
  SELECT max(m) AS a FROM (
    SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS m, count(*) AS n
    FROM shop_orders o WHERE o.order_id IN (SELECT order_id FROM order_items) GROUP BY 1) WHERE n >= 100),
dim AS (
  SELECT c.customer_unique_id, arg_max(c.customer_state, (o.order_purchase_timestamp, c.customer_id)) AS state,
         min(o.order_purchase_timestamp) AS first_ts, max(o.order_purchase_timestamp) AS last_ts
  FROM customers c JOIN shop_orders o ON o.customer_id = c.customer_id GROUP BY 1),
st AS (
  SELECT state, CASE WHEN CAST(date_trunc('month', first_ts) AS DATE) = anchor.a THEN 'new'
                     WHEN CAST(last_ts AS DATE) >= anchor.a - INTERVAL 3 MONTH THEN 'active' ELSE 'inactive' END AS status
  FROM dim, anchor WHERE anchor.a IS NOT NULL),
g AS (SELECT 'state' AS dimension, state AS value, count(*) AS n FROM st GROUP BY state
      UNION ALL SELECT 'status', status, count(*) FROM st GROUP BY status),
tot AS (SELECT count(*) AS t FROM st)
SELECT dimension, value, CAST(n AS BIGINT) AS customers,
       ((2 * CAST(n AS HUGEINT) * 10000 + t) // (2 * CAST(t AS HUGEINT))) / 10000.0 AS share
FROM g, tot
