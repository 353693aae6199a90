-- The ten value rules of the core tables.
WITH fo AS (
  SELECT sum(price) + sum(freight_value) AS total_value, min(order_id) AS order_id FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id),
fo2 AS (SELECT fo.total_value, o.* FROM fo LEFT JOIN shop_orders o ON o.order_id = fo.order_id),
dc AS (SELECT min(o.order_purchase_timestamp) AS f, max(o.order_purchase_timestamp) AS l
       FROM customers c JOIN shop_orders o ON o.customer_id = c.customer_id GROUP BY c.customer_unique_id),
rv AS (SELECT TRY_CAST(trim(review_score) AS BIGINT) AS s, TRY_CAST(review_creation_date AS TIMESTAMP) AS cr,
              TRY_CAST(review_answer_timestamp AS TIMESTAMP) AS an FROM order_reviews),
r AS (
  SELECT 'dim_customers_dates' AS rule, 'error' AS severity, (SELECT count(*) FROM dc WHERE NOT (l >= f)) AS failures
  UNION ALL SELECT 'dim_sellers_state', 'error', (SELECT count(*) FROM sellers WHERE NOT (seller_state IN
    ('AC','AL','AP','AM','BA','CE','DF','ES','GO','MA','MT','MS','MG','PA','PB','PR','PE','PI','RJ','RN','RS','RO','RR','SC','SP','SE','TO')))
  UNION ALL SELECT 'fct_order_items_price', 'error', (SELECT count(*) FROM order_items WHERE NOT (price >= 0))
  UNION ALL SELECT 'fct_orders_total', 'error', (SELECT count(*) FROM fo2 WHERE NOT (total_value >= 0))
  UNION ALL SELECT 'fct_orders_approval', 'error', (SELECT count(*) FROM fo2 WHERE NOT (date_sub('hour', order_purchase_timestamp, order_approved_at) >= 0))
  UNION ALL SELECT 'fct_orders_dispatch', 'warn', (SELECT count(*) FROM fo2 WHERE NOT (date_sub('hour', order_approved_at, order_delivered_carrier_date) >= 0))
  UNION ALL SELECT 'fct_orders_transit', 'warn', (SELECT count(*) FROM fo2 WHERE NOT (date_sub('hour', order_delivered_carrier_date, order_delivered_customer_date) >= 0))
  UNION ALL SELECT 'fct_order_payments_value', 'error', (SELECT count(*) FROM order_payments WHERE NOT (payment_value >= 0))
  UNION ALL SELECT 'fct_reviews_dates', 'error', (SELECT count(*) FROM rv WHERE NOT (an >= cr))
  UNION ALL SELECT 'fct_reviews_score', 'error', (SELECT count(*) FROM rv WHERE NOT (s BETWEEN 1 AND 5)))
SELECT rule, severity, CAST(failures AS BIGINT) AS failures, CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status FROM r
