-- Delivery performance of lines per route from seller state to buyer state.
WITH l AS (
  SELECT s.seller_state, c.customer_state,
         date_sub('hour', o.order_delivered_carrier_date, o.order_delivered_customer_date) AS transit,
         date_sub('hour', o.order_estimated_delivery_date, o.order_delivered_customer_date) AS delay
  FROM order_items i JOIN sellers s ON s.seller_id = i.seller_id JOIN shop_orders o ON o.order_id = i.order_id
  JOIN customers c ON c.customer_id = o.customer_id)
SELECT seller_state, customer_state, count(*) AS lines, count(delay) AS delivered_lines,
       avg(transit) AS avg_transit_hours,
       CASE WHEN count(delay) > 0 THEN CAST(count(*) FILTER (WHERE delay <= 0) AS DOUBLE) / count(delay) END AS on_time_rate,
       avg(delay) AS avg_delay_hours
FROM l GROUP BY 1, 2
