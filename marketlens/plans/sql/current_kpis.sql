-- The reporting month's KPIs with month-on-month change, including order value.
WITH fo AS (
  SELECT t.order_id, t.g, o.order_status, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS m,
         o.order_purchase_timestamp AS ts,
         date_sub('hour', o.order_estimated_delivery_date, o.order_delivered_customer_date) AS delay
  FROM (SELECT order_id, sum(price) AS g FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id) t
  LEFT JOIN shop_orders o ON o.order_id = t.order_id),
anchor AS (SELECT max(m) AS a FROM (SELECT m, count(*) AS n FROM fo WHERE m IS NOT NULL GROUP BY m) WHERE n >= 100),
spine AS (
  SELECT CAST(r.range AS DATE) AS m
  FROM (SELECT date_trunc('month', min(ts)) AS lo, date_trunc('month', max(ts)) AS hi FROM fo) b,
       range(b.lo, b.hi + INTERVAL 1 MONTH, INTERVAL 1 MONTH) r),
monthly AS (
  SELECT m, sum(g) AS gmv, count(*) AS n, count(*) FILTER (WHERE order_status = 'canceled') AS cancelled,
         count(*) FILTER (WHERE delay <= 0) AS on_time, count(delay) AS with_delay
  FROM fo WHERE m IS NOT NULL GROUP BY m),
scores AS (
  SELECT fo.m, sum(TRY_CAST(trim(r.review_score) AS BIGINT)) AS s, count(TRY_CAST(trim(r.review_score) AS BIGINT)) AS k
  FROM order_reviews r JOIN fo ON fo.order_id = r.order_id GROUP BY fo.m),
l AS (
  SELECT spine.m, CAST(coalesce(gmv, 0) AS DECIMAL(38,2)) AS gmv, CAST(round(coalesce(gmv, 0) * 100) AS HUGEINT) AS cents,
         coalesce(n, 0) AS n, cancelled, on_time, with_delay, s, k,
         lag(CAST(round(coalesce(gmv, 0) * 100) AS HUGEINT)) OVER (ORDER BY spine.m) AS pc,
         lag(coalesce(n, 0)) OVER (ORDER BY spine.m) AS pn
  FROM spine LEFT JOIN monthly USING (m) LEFT JOIN scores USING (m))
SELECT m AS month_start, gmv,
       CASE WHEN pc > 0 THEN sign(cents - pc) * ((2 * abs(cents - pc) * 10000 + pc) // (2 * pc)) / 10000.0 END AS gmv_growth_mom,
       CAST(n AS BIGINT) AS orders_count,
       CASE WHEN pn > 0 THEN sign(n - pn) * ((2 * abs(CAST(n - pn AS HUGEINT)) * 10000 + pn) // (2 * CAST(pn AS HUGEINT))) / 10000.0 END AS orders_growth_mom,
       CASE WHEN n > 0 THEN ((2 * cents + n) // (2 * CAST(n AS HUGEINT))) / 100.0 END AS aov,
       CASE WHEN pn > 0 AND pc > 0 AND n > 0 THEN
         sign(cents * pn - pc * n) * ((2 * abs(cents * pn - pc * n) * 10000 + pc * n) // (2 * pc * n)) / 10000.0 END AS aov_growth_mom,
       CASE WHEN k > 0 THEN ((2 * CAST(s AS HUGEINT) * 100 + k) // (2 * CAST(k AS HUGEINT))) / 100.0 END AS avg_review_score,
       CASE WHEN with_delay > 0 THEN ((2 * CAST(on_time AS HUGEINT) * 10000 + with_delay) // (2 * CAST(with_delay AS HUGEINT))) / 10000.0 END AS on_time_rate,
       CASE WHEN n > 0 THEN ((2 * CAST(cancelled AS HUGEINT) * 10000 + n) // (2 * CAST(n AS HUGEINT))) / 10000.0 END AS cancelled_rate
FROM l, anchor WHERE m = anchor.a
