-- Orders per purchase month, one column per listed status.
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month_start,
       count(*) FILTER (WHERE order_status = 'delivered') AS delivered, count(*) FILTER (WHERE order_status = 'shipped') AS shipped,
       count(*) FILTER (WHERE order_status = 'canceled') AS canceled, count(*) FILTER (WHERE order_status = 'unavailable') AS unavailable,
       count(*) FILTER (WHERE order_status = 'invoiced') AS invoiced, count(*) FILTER (WHERE order_status = 'processing') AS processing,
       count(*) FILTER (WHERE order_status = 'created') AS created, count(*) FILTER (WHERE order_status = 'approved') AS approved
FROM shop_orders GROUP BY 1
