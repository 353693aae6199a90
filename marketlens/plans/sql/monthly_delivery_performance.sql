-- Per purchase month of orders with lines: deliveries, mean stage hours, on-time rate, late and inverted orders.
WITH o AS (
  SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS m,
         date_sub('hour', o.order_purchase_timestamp, o.order_approved_at) AS approval,
         date_sub('hour', o.order_approved_at, o.order_delivered_carrier_date) AS dispatch,
         date_sub('hour', o.order_delivered_carrier_date, o.order_delivered_customer_date) AS transit,
         date_sub('hour', o.order_estimated_delivery_date, o.order_delivered_customer_date) AS delay
  FROM shop_orders o WHERE o.order_id IN (SELECT order_id FROM order_items WHERE order_id IS NOT NULL)
    AND o.order_purchase_timestamp IS NOT NULL)
SELECT m AS month_start, count(*) AS orders, count(delay) AS delivered_orders, avg(approval) AS avg_approval_hours,
       avg(dispatch) AS avg_dispatch_hours, avg(transit) AS avg_transit_hours, avg(delay) AS avg_delay_hours,
       CASE WHEN count(delay) > 0 THEN CAST(count(*) FILTER (WHERE delay <= 0) AS DOUBLE) / count(delay) END AS on_time_rate,
       count(*) FILTER (WHERE delay > 0) AS late_orders,
       count(*) FILTER (WHERE dispatch < 0 OR transit < 0) AS inverted_orders
FROM o GROUP BY m
