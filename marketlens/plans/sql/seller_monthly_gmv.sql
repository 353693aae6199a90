-- Monthly GMV, orders, items and growth per seller from the first sale month to the last purchase month.
WITH lines AS (
  SELECT i.seller_id, i.order_id, i.price, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS m
  FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id WHERE i.seller_id IS NOT NULL),
agg AS (SELECT seller_id, m, sum(price) AS gmv, count(DISTINCT order_id) AS n, count(*) AS k FROM lines GROUP BY 1, 2),
firsts AS (SELECT seller_id, min(m) AS f FROM agg GROUP BY 1),
lastm AS (SELECT CAST(date_trunc('month', max(order_purchase_timestamp)) AS DATE) AS l FROM shop_orders),
grid AS (SELECT seller_id, CAST(r.range AS DATE) AS m FROM firsts, lastm, range(firsts.f, lastm.l + INTERVAL 1 MONTH, INTERVAL 1 MONTH) r),
filled AS (
  SELECT g.seller_id, g.m, CAST(coalesce(a.gmv, 0) AS DECIMAL(38,2)) AS gmv, coalesce(a.n, 0) AS n, coalesce(a.k, 0) AS k
  FROM grid g LEFT JOIN agg a ON a.seller_id = g.seller_id AND a.m = g.m),
l AS (SELECT *, CAST(round(gmv * 100) AS HUGEINT) AS c, lag(CAST(round(gmv * 100) AS HUGEINT)) OVER (PARTITION BY seller_id ORDER BY m) AS p FROM filled)
SELECT seller_id, m AS month_start, gmv, CAST(n AS BIGINT) AS orders_count, CAST(k AS BIGINT) AS items_sold,
       CASE WHEN p > 0 THEN sign(c - p) * ((2 * abs(c - p) * 10000 + p) // (2 * p)) / 10000.0 END AS gmv_growth_mom
FROM l
