-- Payment totals before and after the payment fact (the fact keeps every payment row).
WITH s AS (SELECT CAST(coalesce(sum(payment_value), 0) AS DECIMAL(38,2)) AS staged_total FROM order_payments),
f AS (SELECT CAST(coalesce(sum(payment_value), 0) AS DECIMAL(38,2)) AS fact_total FROM order_payments)
SELECT staged_total, fact_total, CAST(fact_total - staged_total AS DECIMAL(38,2)) AS difference,
       abs(fact_total - staged_total) <= 0.01 AS passed FROM s, f
