-- Eleven monthly KPIs for every month from the first to the last purchase month.
-- Ratios are rounded half away from zero with integer arithmetic.
WITH fo AS (
  SELECT t.order_id, t.g, o.order_status, o.order_purchase_timestamp AS ts,
         CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS m,
         c.customer_unique_id AS p,
         date_sub('hour', o.order_estimated_delivery_date, o.order_delivered_customer_date) AS delay
  FROM (SELECT order_id, sum(price) AS g FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id) t
  LEFT JOIN shop_orders o ON o.order_id = t.order_id LEFT JOIN customers c ON c.customer_id = o.customer_id),
spine AS (
  SELECT CAST(r.range AS DATE) AS m
  FROM (SELECT date_trunc('month', min(ts)) AS lo, date_trunc('month', max(ts)) AS hi FROM fo) b,
       range(b.lo, b.hi + INTERVAL 1 MONTH, INTERVAL 1 MONTH) r),
monthly AS (
  SELECT m, sum(g) AS gmv, count(*) AS n, count(DISTINCT p) AS persons,
         count(*) FILTER (WHERE order_status = 'canceled') AS cancelled,
         count(*) FILTER (WHERE delay <= 0) AS on_time, count(delay) AS with_delay
  FROM fo WHERE m IS NOT NULL GROUP BY m),
sellers AS (
  SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS m, count(DISTINCT s.seller_id) AS k
  FROM order_items i JOIN sellers s ON s.seller_id = i.seller_id JOIN shop_orders o ON o.order_id = i.order_id
  GROUP BY 1),
pm AS (SELECT DISTINCT p, m FROM fo WHERE p IS NOT NULL AND m IS NOT NULL),
ret AS (
  SELECT a.m, count(*) AS persons,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM pm b WHERE b.p = a.p AND b.m < a.m AND b.m >= a.m - INTERVAL 3 MONTH)) AS back
  FROM pm a GROUP BY a.m),
scores AS (
  SELECT fo.m, sum(TRY_CAST(trim(r.review_score) AS BIGINT)) AS s, count(TRY_CAST(trim(r.review_score) AS BIGINT)) AS k
  FROM order_reviews r JOIN fo ON fo.order_id = r.order_id GROUP BY fo.m),
filled AS (
  SELECT spine.m, CAST(coalesce(monthly.gmv, 0) AS DECIMAL(38,2)) AS gmv, coalesce(monthly.n, 0) AS n,
         coalesce(sellers.k, 0) AS active_sellers, coalesce(monthly.persons, 0) AS persons,
         ret.persons AS rp, ret.back, monthly.cancelled, monthly.on_time, monthly.with_delay, scores.s, scores.k
  FROM spine LEFT JOIN monthly USING (m) LEFT JOIN sellers USING (m) LEFT JOIN ret USING (m) LEFT JOIN scores USING (m)),
lagged AS (
  SELECT *, CAST(round(gmv * 100) AS HUGEINT) AS cents,
         lag(CAST(round(gmv * 100) AS HUGEINT)) OVER (ORDER BY m) AS prev_cents,
         lag(n) OVER (ORDER BY m) AS prev_n
  FROM filled)
SELECT md5(CAST(m AS VARCHAR)) AS month_key, m AS month_start, gmv,
       CASE WHEN prev_cents > 0 THEN sign(cents - prev_cents) * ((2 * abs(cents - prev_cents) * 10000 + prev_cents) // (2 * prev_cents)) / 10000.0 END AS gmv_growth_mom,
       CAST(n AS BIGINT) AS orders_count,
       CASE WHEN prev_n > 0 THEN sign(n - prev_n) * ((2 * abs(CAST(n - prev_n AS HUGEINT)) * 10000 + prev_n) // (2 * CAST(prev_n AS HUGEINT))) / 10000.0 END AS orders_growth_mom,
       CASE WHEN n > 0 THEN ((2 * cents + n) // (2 * CAST(n AS HUGEINT))) / 100.0 END AS aov,
       CAST(active_sellers AS BIGINT) AS active_sellers, CAST(persons AS BIGINT) AS active_customers,
       CASE WHEN rp > 0 THEN ((2 * CAST(back AS HUGEINT) * 10000 + rp) // (2 * CAST(rp AS HUGEINT))) / 10000.0 END AS retention_rate_3m,
       CASE WHEN n > 0 THEN ((2 * CAST(cancelled AS HUGEINT) * 10000 + n) // (2 * CAST(n AS HUGEINT))) / 10000.0 END AS cancelled_rate,
       CASE WHEN with_delay > 0 THEN ((2 * CAST(on_time AS HUGEINT) * 10000 + with_delay) // (2 * CAST(with_delay AS HUGEINT))) / 10000.0 END AS on_time_rate,
       CASE WHEN k > 0 THEN sign(s) * ((2 * abs(CAST(s AS HUGEINT)) * 100 + k) // (2 * CAST(k AS HUGEINT))) / 100.0 END AS avg_review_score
FROM lagged
