-- Buyers of a month who also bought in one of the 1 to 12 months before, per state and for all together.
WITH pm AS (
  SELECT DISTINCT c.customer_unique_id AS p, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS m
  FROM shop_orders o JOIN customers c USING (customer_id)
  WHERE o.order_id IN (SELECT order_id FROM order_items) AND c.customer_unique_id IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL),
home AS (
  SELECT c.customer_unique_id AS p, arg_max(c.customer_state, (o.order_purchase_timestamp, c.customer_id)) AS state
  FROM shop_orders o JOIN customers c USING (customer_id) GROUP BY 1),
gaps AS (SELECT p, m, date_diff('month', lag(m) OVER (PARTITION BY p ORDER BY m), m) AS since FROM pm),
rows AS (
  SELECT m, state, since FROM gaps JOIN home USING (p) WHERE state IS NOT NULL
  UNION ALL SELECT m, NULL, since FROM gaps)
SELECT m AS month_start, state AS customer_state, look_back, count(*) AS active_customers,
       count(*) FILTER (WHERE since <= look_back) AS returning_customers,
       CAST(count(*) FILTER (WHERE since <= look_back) AS DOUBLE) / count(*) AS retention_rate
FROM rows, (SELECT range AS look_back FROM range(1, 13)) GROUP BY ALL
