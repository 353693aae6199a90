-- Cohort table of sellers by first-sale month.
WITH sm AS (
  SELECT DISTINCT i.seller_id AS s, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS m
  FROM order_items i JOIN sellers x ON x.seller_id = i.seller_id JOIN shop_orders o ON o.order_id = i.order_id),
cohort AS (SELECT s, min(m) AS cm FROM sm GROUP BY s),
sizes AS (SELECT cm, count(*) AS size FROM cohort GROUP BY cm),
act AS (SELECT cohort.cm, date_diff('month', cohort.cm, sm.m) AS off, count(*) AS n FROM sm JOIN cohort USING (s) GROUP BY 1, 2),
lastm AS (SELECT max(m) AS l FROM sm),
grid AS (SELECT cm, size, r.range AS off FROM sizes, lastm, range(0, date_diff('month', sizes.cm, lastm.l) + 1) r)
SELECT g.cm AS cohort_month, CAST(g.off AS BIGINT) AS month_offset, CAST(g.size AS BIGINT) AS cohort_size,
       CAST(coalesce(a.n, 0) AS BIGINT) AS active, CAST(coalesce(a.n, 0) AS DOUBLE) / g.size AS share
FROM grid g LEFT JOIN act a ON a.cm = g.cm AND a.off = g.off
