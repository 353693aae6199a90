-- Largest, fastest-growing and most-shrinking categories of the reporting month.
WITH fo AS (
  SELECT o.order_purchase_timestamp AS ts, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS m
  FROM shop_orders o WHERE o.order_id IN (SELECT order_id FROM order_items WHERE order_id IS NOT NULL)),
anchor AS (SELECT max(m) AS a FROM (SELECT m, count(*) AS n FROM fo GROUP BY m) WHERE n >= 100),
pcat AS (SELECT p.product_id, coalesce(t.string_field_1, 'Uncategorized') AS cat
         FROM products p LEFT JOIN category_translation t ON t.string_field_0 = p.product_category_name),
cats AS (SELECT DISTINCT cat FROM pcat),
lines AS (SELECT coalesce(pcat.cat, 'Uncategorized') AS cat, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS m, i.price
          FROM order_items i LEFT JOIN shop_orders o ON o.order_id = i.order_id LEFT JOIN pcat ON pcat.product_id = i.product_id),
cur AS (SELECT c.cat, CAST(coalesce(sum(l.price), 0) AS DECIMAL(38,2)) AS gmv FROM cats c, anchor
        LEFT JOIN lines l ON l.cat = c.cat AND l.m = anchor.a GROUP BY c.cat),
prev AS (SELECT c.cat, CAST(coalesce(sum(l.price), 0) AS DECIMAL(38,2)) AS gmv FROM cats c, anchor
         LEFT JOIN lines l ON l.cat = c.cat AND l.m = anchor.a - INTERVAL 1 MONTH GROUP BY c.cat),
has_prev AS (SELECT (SELECT a FROM anchor) - INTERVAL 1 MONTH >= (SELECT date_trunc('month', min(ts)) FROM fo) AS ok),
g AS (
  SELECT cur.cat AS category_name, cur.gmv,
         CASE WHEN (SELECT ok FROM has_prev) AND prev.gmv > 0 THEN
           sign(CAST(round(cur.gmv * 100) AS HUGEINT) - CAST(round(prev.gmv * 100) AS HUGEINT))
           * ((2 * abs(CAST(round(cur.gmv * 100) AS HUGEINT) - CAST(round(prev.gmv * 100) AS HUGEINT)) * 10000
               + CAST(round(prev.gmv * 100) AS HUGEINT)) // (2 * CAST(round(prev.gmv * 100) AS HUGEINT))) / 10000.0 END AS gmv_growth_mom
  FROM cur JOIN prev USING (cat) WHERE (SELECT a FROM anchor) IS NOT NULL),
lists AS (
  SELECT 'largest' AS list_type, row_number() OVER (ORDER BY gmv DESC, category_name) AS rank, * FROM g WHERE gmv > 0
  UNION ALL SELECT 'growing', row_number() OVER (ORDER BY gmv_growth_mom DESC, category_name), * FROM g WHERE gmv_growth_mom > 0
  UNION ALL SELECT 'shrinking', row_number() OVER (ORDER BY gmv_growth_mom ASC, category_name), * FROM g WHERE gmv_growth_mom < 0)
SELECT list_type, CAST(rank AS BIGINT) AS rank, category_name, gmv, gmv_growth_mom FROM lists WHERE rank <= 5
