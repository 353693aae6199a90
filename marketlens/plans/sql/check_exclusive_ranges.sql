-- Per person, purchase-to-estimate windows that are open, inverted or overlapping the next one.
WITH r AS (
  SELECT c.customer_unique_id, o.order_id, o.order_purchase_timestamp AS lower_bound,
         o.order_estimated_delivery_date AS upper_bound,
         lead(o.order_purchase_timestamp) OVER (PARTITION BY c.customer_unique_id
           ORDER BY o.order_purchase_timestamp ASC NULLS FIRST, o.order_estimated_delivery_date ASC NULLS FIRST, o.order_id ASC NULLS FIRST) AS nxt
  FROM shop_orders o JOIN customers c ON c.customer_id = o.customer_id)
SELECT customer_unique_id, order_id, lower_bound, upper_bound, 'null_bound' AS violation FROM r
WHERE lower_bound IS NULL OR upper_bound IS NULL
UNION ALL SELECT customer_unique_id, order_id, lower_bound, upper_bound, 'inverted' FROM r WHERE lower_bound >= upper_bound
UNION ALL SELECT customer_unique_id, order_id, lower_bound, upper_bound, 'overlap' FROM r WHERE nxt < upper_bound
