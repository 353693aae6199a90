-- Orders waiting at each stage when each day ended.
WITH o AS (
  SELECT order_purchase_timestamp AS p, order_approved_at AS a, order_delivered_carrier_date AS c,
         order_delivered_customer_date AS d, order_estimated_delivery_date AS e
  FROM shop_orders
  WHERE coalesce(order_status, '') NOT IN ('canceled', 'unavailable') AND NOT (coalesce(order_status, '') = 'delivered' AND order_delivered_customer_date IS NULL)),
days AS (
  SELECT CAST(r.range AS DATE) AS day, r.range + INTERVAL 1 DAY AS t
  FROM (SELECT date_trunc('day', min(order_purchase_timestamp)) AS lo, date_trunc('day', max(order_purchase_timestamp)) AS hi FROM shop_orders) b,
       range(b.lo, b.hi + INTERVAL 1 DAY, INTERVAL 1 DAY) r),
waiting AS (
  SELECT day, t, e, CASE WHEN c < t THEN 2 WHEN a < t THEN 1 ELSE 0 END AS stage
  FROM days JOIN o ON p < t AND NOT coalesce(d < t, false))
SELECT day AS period_start, count(stage) FILTER (WHERE stage = 0) AS awaiting_approval, count(stage) FILTER (WHERE stage = 1) AS awaiting_dispatch,
       count(stage) FILTER (WHERE stage = 2) AS in_transit, count(stage) FILTER (WHERE e < waiting.t) AS overdue
FROM days LEFT JOIN waiting USING (day) GROUP BY day
