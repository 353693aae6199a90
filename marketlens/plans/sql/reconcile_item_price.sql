-- Line price totals before and after the line fact (the fact keeps every line).
WITH s AS (SELECT CAST(coalesce(sum(price), 0) AS DECIMAL(38,2)) AS staged_total FROM order_items),
f AS (SELECT CAST(coalesce(sum(i.price), 0) AS DECIMAL(38,2)) AS fact_total FROM order_items i
      LEFT JOIN shop_orders o ON o.order_id = i.order_id LEFT JOIN products p ON p.product_id = i.product_id
      LEFT JOIN sellers x ON x.seller_id = i.seller_id)
SELECT staged_total, fact_total, CAST(fact_total - staged_total AS DECIMAL(38,2)) AS difference,
       abs(fact_total - staged_total) <= 0.01 AS passed FROM s, f
