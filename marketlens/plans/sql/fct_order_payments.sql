-- One row per payment; the order key only when the order has lines.
WITH w AS (SELECT DISTINCT order_id FROM order_items WHERE order_id IS NOT NULL)
SELECT md5(p.order_id || '-' || CAST(p.payment_sequential AS VARCHAR)) AS order_payment_key, p.order_id,
       CASE WHEN w.order_id IS NOT NULL THEN md5(p.order_id) END AS order_key,
       p.payment_sequential, p.payment_installments, p.payment_type, p.payment_value
FROM order_payments p LEFT JOIN w ON w.order_id = p.order_id
