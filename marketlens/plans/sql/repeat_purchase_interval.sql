-- Time between a person's consecutive purchases, per first-purchase month.
WITH p AS (
  SELECT c.customer_unique_id AS person, o.order_id, o.order_purchase_timestamp AS ts
  FROM shop_orders o JOIN customers c ON c.customer_id = o.customer_id
  WHERE c.customer_unique_id IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL),
g AS (
  SELECT person, ts, row_number() OVER w AS k,
         date_sub('second', lag(ts) OVER w, ts) / 86400.0 AS gap
  FROM p WINDOW w AS (PARTITION BY person ORDER BY ts, order_id)),
per AS (
  SELECT person, CAST(date_trunc('month', min(ts)) AS DATE) AS cm, count(*) AS n,
         max(gap) FILTER (WHERE k = 2) AS second_gap, sum(gap) AS s, count(gap) AS m
  FROM g GROUP BY person)
SELECT cm AS cohort_month, count(*) AS persons, count(*) FILTER (WHERE n >= 2) AS repeat_persons,
       avg(second_gap) AS avg_days_to_second,
       CASE WHEN sum(m) > 0 THEN CAST(sum(s) AS DOUBLE) / sum(m) END AS avg_gap_days
FROM per GROUP BY cm
