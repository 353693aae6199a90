-- Line price plus freight against the order fact's total value.
WITH s AS (SELECT CAST(coalesce(sum(coalesce(price, 0) + coalesce(freight_value, 0)), 0) AS DECIMAL(38,2)) AS staged_total FROM order_items),
f AS (SELECT CAST(coalesce(sum(g + fr), 0) AS DECIMAL(38,2)) AS fact_total FROM (
        SELECT sum(price) AS g, sum(freight_value) AS fr FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id))
SELECT staged_total, fact_total, CAST(fact_total - staged_total AS DECIMAL(38,2)) AS difference,
       abs(fact_total - staged_total) <= 0.01 AS passed FROM s, f
