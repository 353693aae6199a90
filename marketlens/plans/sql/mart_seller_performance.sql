-- Scorecard per seller with a sale.
WITH fo AS (
  SELECT o.order_id, o.order_purchase_timestamp AS ts,
         date_sub('hour', o.order_approved_at, o.order_delivered_carrier_date) AS dispatch,
         date_sub('hour', o.order_delivered_carrier_date, o.order_delivered_customer_date) AS transit,
         date_sub('hour', o.order_estimated_delivery_date, o.order_delivered_customer_date) AS delay
  FROM shop_orders o),
lines AS (
  SELECT i.order_id, i.seller_id, i.product_id, i.price, fo.ts, fo.dispatch, fo.transit, fo.delay
  FROM order_items i JOIN sellers s ON s.seller_id = i.seller_id LEFT JOIN fo ON fo.order_id = i.order_id),
last_month AS (
  SELECT max(CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE)) AS lm
  FROM shop_orders o WHERE o.order_id IN (SELECT order_id FROM order_items)),
base AS (
  SELECT seller_id, sum(price) AS gmv, count(DISTINCT order_id) AS n,
         sum(dispatch) AS ds, count(dispatch) AS dk, sum(transit) AS ts_, count(transit) AS tk,
         sum(delay) AS ys, count(delay) AS yk, count(*) FILTER (WHERE delay <= 0) AS on_time,
         max(CAST(date_trunc('month', ts) AS DATE)) AS seller_last
  FROM lines GROUP BY seller_id),
sole AS (SELECT order_id, min(seller_id) AS seller_id, count(*) AS nl FROM lines GROUP BY order_id
         HAVING min(seller_id) = max(seller_id)),
rev AS (
  SELECT order_id, sum(TRY_CAST(trim(review_score) AS BIGINT)) AS s, count(TRY_CAST(trim(review_score) AS BIGINT)) AS k
  FROM order_reviews GROUP BY order_id),
scores AS (
  SELECT sole.seller_id, sum(sole.nl * rev.s) AS ps, sum(sole.nl * rev.k) AS pk
  FROM sole JOIN rev ON rev.order_id = sole.order_id GROUP BY 1),
flags AS (
  SELECT l.seller_id, count(*) AS k,
         count(*) FILTER (WHERE coalesce(p.product_photos_qty, 0) = 0) AS no_photo,
         count(*) FILTER (WHERE p.product_category_name IS NULL) AS no_cat
  FROM lines l JOIN products p ON p.product_id = l.product_id GROUP BY 1),
card AS (
  SELECT md5(b.seller_id) AS seller_key, s.seller_state, b.*, sc.ps, sc.pk, f.k AS fk, f.no_photo, f.no_cat,
         CASE WHEN b.yk > 0 THEN CAST(b.ys AS DOUBLE) / b.yk END AS delay_mean
  FROM base b JOIN sellers s ON s.seller_id = b.seller_id
  LEFT JOIN scores sc ON sc.seller_id = b.seller_id LEFT JOIN flags f ON f.seller_id = b.seller_id),
region AS (SELECT seller_state, avg(delay_mean) AS rm FROM card WHERE seller_state IS NOT NULL GROUP BY 1)
SELECT seller_key, card.seller_state, CAST(gmv AS DECIMAL(38,2)) AS total_gmv, CAST(n AS BIGINT) AS orders_count,
       CASE WHEN dk > 0 THEN sign(ds) * ((2 * abs(CAST(ds AS HUGEINT)) * 10 + dk) // (2 * CAST(dk AS HUGEINT))) / 10.0 END AS avg_dispatch_time_hours,
       CASE WHEN tk > 0 THEN sign(ts_) * ((2 * abs(CAST(ts_ AS HUGEINT)) * 10 + tk) // (2 * CAST(tk AS HUGEINT))) / 10.0 END AS avg_transit_time_hours,
       CASE WHEN yk > 0 THEN sign(ys) * ((2 * abs(CAST(ys AS HUGEINT)) * 10 + yk) // (2 * CAST(yk AS HUGEINT))) / 10.0 END AS avg_delay_hours,
       round(region.rm, 1) AS region_avg_delay_hours,
       CASE WHEN yk > 0 THEN ((2 * CAST(on_time AS HUGEINT) * 10000 + yk) // (2 * CAST(yk AS HUGEINT))) / 10000.0 END AS on_time_rate,
       seller_last >= (SELECT lm FROM last_month) - INTERVAL 3 MONTH AS is_active,
       CASE WHEN pk > 0 THEN ((2 * CAST(ps AS HUGEINT) * 100 + pk) // (2 * CAST(pk AS HUGEINT))) / 100.0 END AS avg_review_score,
       CASE WHEN fk > 0 THEN ((2 * CAST(no_photo AS HUGEINT) * 10000 + fk) // (2 * CAST(fk AS HUGEINT))) / 10000.0 END AS pct_products_no_photo,
       CASE WHEN fk > 0 THEN ((2 * CAST(no_cat AS HUGEINT) * 10000 + fk) // (2 * CAST(fk AS HUGEINT))) / 10000.0 END AS pct_products_no_category
FROM card LEFT JOIN region ON region.seller_state = card.seller_state
