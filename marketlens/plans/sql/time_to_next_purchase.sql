-- Kaplan-Meier estimate of the days from one purchase to the next.
WITH pairs AS (
  SELECT c.customer_unique_id AS p, o.order_purchase_timestamp AS ts
  FROM shop_orders o JOIN customers c USING (customer_id) WHERE c.customer_unique_id IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL),
waits AS (
  SELECT row_number() OVER w AS k, CAST(ts AS DATE) AS day, CAST(lead(ts) OVER w AS DATE) AS following
  FROM pairs WINDOW w AS (PARTITION BY p ORDER BY ts)),
lengths AS (
  SELECT k, following IS NOT NULL AS ended, coalesce(following, (SELECT CAST(max(ts) AS DATE) FROM pairs)) - day AS days FROM waits),
risk AS (
  SELECT k, days, count(*) FILTER (WHERE ended) AS returned, sum(count(*)) OVER (PARTITION BY k ORDER BY days DESC) AS at_risk
  FROM lengths GROUP BY k, days)
SELECT k AS purchase_number, days, CAST(at_risk AS BIGINT) AS at_risk, returned,
       product(1 - returned / at_risk) OVER (PARTITION BY k ORDER BY days) AS share_waiting
FROM risk WHERE returned > 0
