-- Cohort table: persons of each first-purchase month buying again in each later month.
WITH pm AS (
  SELECT DISTINCT c.customer_unique_id AS p, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS m
  FROM shop_orders o JOIN customers c ON c.customer_id = o.customer_id WHERE c.customer_unique_id IS NOT NULL),
cohort AS (SELECT p, min(m) AS cm FROM pm GROUP BY p),
sizes AS (SELECT cm, count(*) AS size FROM cohort GROUP BY cm),
act AS (SELECT cohort.cm, date_diff('month', cohort.cm, pm.m) AS off, count(*) AS n
        FROM pm JOIN cohort USING (p) GROUP BY 1, 2),
lastm AS (SELECT max(m) AS l FROM pm),
grid AS (SELECT cm, size, r.range AS off FROM sizes, lastm, range(0, date_diff('month', sizes.cm, lastm.l) + 1) r)
SELECT g.cm AS cohort_month, CAST(g.off AS BIGINT) AS month_offset, CAST(g.size AS BIGINT) AS cohort_size,
       CAST(coalesce(a.n, 0) AS BIGINT) AS active, CAST(coalesce(a.n, 0) AS DOUBLE) / g.size AS share
FROM grid g LEFT JOIN act a ON a.cm = g.cm AND a.off = g.off
