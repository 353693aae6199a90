-- Orders and GMV of every hour from the first purchase to the last.
WITH hours AS (SELECT order_id, date_trunc('hour', order_purchase_timestamp) AS h FROM shop_orders),
spine AS (SELECT unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS h FROM hours)
SELECT s.h AS hour_start, (SELECT count(*) FROM hours o WHERE o.h = s.h) AS orders_count,
       coalesce((SELECT sum(i.price) FROM order_items i JOIN hours o USING (order_id) WHERE o.h = s.h), 0) AS gmv
FROM spine s
