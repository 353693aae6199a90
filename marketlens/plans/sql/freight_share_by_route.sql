-- Freight against goods value per route from seller state to buyer state.
WITH l AS (
  SELECT x.seller_state, c.customer_state, i.price, coalesce(i.freight_value, 0) AS fr
  FROM order_items i JOIN sellers x ON x.seller_id = i.seller_id JOIN shop_orders o ON o.order_id = i.order_id
  JOIN customers c ON c.customer_id = o.customer_id)
SELECT seller_state, customer_state, count(*) AS lines, CAST(sum(price) AS DECIMAL(38,2)) AS gmv,
       CAST(sum(fr) AS DECIMAL(38,2)) AS freight,
       CASE WHEN sum(price) <> 0 THEN CAST(sum(fr) AS DOUBLE) / CAST(sum(price) AS DOUBLE) END AS freight_share,
       CAST(sum(fr) AS DOUBLE) / count(*) AS avg_freight
FROM l GROUP BY 1, 2
