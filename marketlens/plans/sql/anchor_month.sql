-- Latest purchase month with at least 100 orders that have lines.
WITH m AS (
  SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month_start, count(*) AS orders_count
  FROM shop_orders o WHERE o.order_id IN (SELECT order_id FROM order_items)
  GROUP BY 1)
SELECT month_start, orders_count FROM m WHERE orders_count >= 100 ORDER BY month_start DESC LIMIT 1
