-- Per status, whether the latest purchase is within 7 days of 2025-04-01.
SELECT order_status, max(order_purchase_timestamp) AS latest_purchase,
       TIMESTAMP '2025-04-01 00:00:00' - INTERVAL 7 DAY AS threshold,
       coalesce(max(order_purchase_timestamp) >= TIMESTAMP '2025-04-01 00:00:00' - INTERVAL 7 DAY, false) AS passed
FROM shop_orders GROUP BY order_status
