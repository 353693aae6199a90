-- Per order: billed goods plus freight, paid, gap and paid ratio.
WITH b AS (SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS billed FROM order_items WHERE order_id IS NOT NULL GROUP BY 1),
p AS (SELECT order_id, sum(coalesce(payment_value, 0)) AS paid FROM order_payments WHERE order_id IS NOT NULL GROUP BY 1),
j AS (SELECT coalesce(b.order_id, p.order_id) AS order_id, coalesce(b.billed, 0) AS billed, coalesce(p.paid, 0) AS paid
      FROM b FULL JOIN p ON p.order_id = b.order_id)
SELECT order_id, CAST(billed AS DECIMAL(38,2)) AS billed, CAST(paid AS DECIMAL(38,2)) AS paid,
       CAST(paid - billed AS DECIMAL(38,2)) AS gap,
       CASE WHEN billed <> 0 THEN CAST(paid AS DOUBLE) / CAST(billed AS DOUBLE) END AS paid_ratio
FROM j
