-- GMV, growth, orders and items for every category and every month, sold or not.
WITH fo AS (
  SELECT o.order_purchase_timestamp AS ts FROM shop_orders o
  WHERE o.order_id IN (SELECT order_id FROM order_items WHERE order_id IS NOT NULL)),
months AS (
  SELECT CAST(r.range AS DATE) AS m
  FROM (SELECT date_trunc('month', min(ts)) AS lo, date_trunc('month', max(ts)) AS hi FROM fo) b,
       range(b.lo, b.hi + INTERVAL 1 MONTH, INTERVAL 1 MONTH) r),
pcat AS (
  SELECT p.product_id, coalesce(t.string_field_1, 'Uncategorized') AS cat
  FROM products p LEFT JOIN category_translation t ON t.string_field_0 = p.product_category_name),
cats AS (SELECT DISTINCT cat FROM pcat),
lines AS (
  SELECT coalesce(pcat.cat, 'Uncategorized') AS cat, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS m,
         i.order_id, i.price
  FROM order_items i LEFT JOIN shop_orders o ON o.order_id = i.order_id LEFT JOIN pcat ON pcat.product_id = i.product_id),
agg AS (SELECT cat, m, sum(price) AS gmv, count(DISTINCT order_id) AS n, count(*) AS k FROM lines GROUP BY cat, m),
grid AS (
  SELECT months.m, cats.cat, CAST(coalesce(agg.gmv, 0) AS DECIMAL(38,2)) AS gmv, coalesce(agg.n, 0) AS n,
         coalesce(agg.k, 0) AS k
  FROM months CROSS JOIN cats LEFT JOIN agg ON agg.cat = cats.cat AND agg.m = months.m),
lagged AS (
  SELECT *, CAST(round(gmv * 100) AS HUGEINT) AS cents,
         lag(CAST(round(gmv * 100) AS HUGEINT)) OVER (PARTITION BY cat ORDER BY m) AS prev
  FROM grid)
SELECT md5(CAST(m AS VARCHAR) || '-' || cat) AS product_performance_key, m AS month_start, cat AS category_name, gmv,
       CASE WHEN prev > 0 THEN sign(cents - prev) * ((2 * abs(cents - prev) * 10000 + prev) // (2 * prev)) / 10000.0 END AS gmv_growth_mom,
       CAST(n AS BIGINT) AS orders_count, CAST(k AS BIGINT) AS items_sold
FROM lagged
