-- Best and worst three products, sellers and states by GMV, for the reporting month and all time.
WITH anchor AS (
  SELECT max(m) AS a FROM (
    SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS m, count(*) AS n
    FROM shop_orders o WHERE o.order_id IN (SELECT order_id FROM order_items) GROUP BY 1) WHERE n >= 100),
dimc AS (
  SELECT c.customer_unique_id, arg_max(c.customer_state, (o.order_purchase_timestamp, c.customer_id)) AS state
  FROM customers c JOIN shop_orders o ON o.customer_id = c.customer_id GROUP BY 1),
lines AS (
  SELECT i.price, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS m,
         CASE WHEN p.product_id IS NOT NULL THEN md5(p.product_id) END AS product_key,
         coalesce(t.string_field_1, 'Uncategorized') AS cat,
         CASE WHEN s.seller_id IS NOT NULL THEN md5(s.seller_id) END AS seller_key,
         dimc.state
  FROM order_items i LEFT JOIN shop_orders o ON o.order_id = i.order_id
  LEFT JOIN customers c ON c.customer_id = o.customer_id
  LEFT JOIN dimc ON dimc.customer_unique_id = c.customer_unique_id
  LEFT JOIN products p ON p.product_id = i.product_id
  LEFT JOIN category_translation t ON t.string_field_0 = p.product_category_name
  LEFT JOIN sellers s ON s.seller_id = i.seller_id),
ent AS (
  SELECT 'product' AS entity_type, product_key AS entity_id, cat AS entity_name, price, m FROM lines WHERE product_key IS NOT NULL
  UNION ALL SELECT 'seller', seller_key, seller_key, price, m FROM lines WHERE seller_key IS NOT NULL
  UNION ALL SELECT 'region', state, state, price, m FROM lines WHERE state IS NOT NULL),
tot AS (
  SELECT entity_type, 'all_time' AS period_type, entity_id, entity_name, sum(price) AS gmv FROM ent GROUP BY ALL
  UNION ALL
  SELECT entity_type, 'current_month', entity_id, entity_name, sum(price) FROM ent, anchor WHERE m = anchor.a GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY entity_type, period_type ORDER BY gmv DESC, entity_id ASC) AS rt,
            row_number() OVER (PARTITION BY entity_type, period_type ORDER BY gmv ASC, entity_id ASC) AS rb
  FROM tot),
picked AS (
  SELECT entity_type, period_type, 'top' AS direction, entity_id, entity_name, gmv, rt AS rank FROM ranked WHERE rt <= 3
  UNION ALL
  SELECT entity_type, period_type, 'bottom', entity_id, entity_name, gmv, rb FROM ranked WHERE rb <= 3)
SELECT md5(entity_type || '-' || period_type || '-' || direction || '-' || entity_id) AS top_performer_key,
       entity_type, period_type, direction, entity_id, entity_name, CAST(gmv AS DECIMAL(38,2)) AS gmv,
       CAST(rank AS BIGINT) AS rank
FROM picked
