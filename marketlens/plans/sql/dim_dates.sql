-- One row per day over the whole years the purchases cover.
WITH b AS (SELECT make_date(year(min(order_purchase_timestamp)), 1, 1) AS lo,
                  make_date(year(max(order_purchase_timestamp)), 12, 31) AS hi FROM shop_orders),
d AS (SELECT CAST(r.range AS DATE) AS date_day FROM b, range(b.lo, b.hi + INTERVAL 1 DAY, INTERVAL 1 DAY) r)
SELECT date_day, CAST(year(date_day) AS BIGINT) AS year, CAST(month(date_day) AS BIGINT) AS month,
       strftime(date_day, '%B') AS month_name, CAST(quarter(date_day) AS BIGINT) AS quarter,
       CAST(dayofweek(date_day) + 1 AS BIGINT) AS day_of_week, strftime(date_day, '%A') AS day_name,
       dayofweek(date_day) IN (0, 6) AS is_weekend
FROM d
