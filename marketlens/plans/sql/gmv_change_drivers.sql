WITH category AS (
  SELECT product_id, coalesce(any_value(t.string_field_1), 'Uncategorized') AS category
  FROM products p LEFT JOIN category_translation t ON t.string_field_0 = p.product_category_name
  GROUP BY product_id
), line AS (
  SELECT date_trunc('month', o.order_purchase_timestamp)::DATE AS month_start, i.order_id, i.price,
         coalesce(c.category, 'Uncategorized') AS category
  FROM order_items i JOIN shop_orders o USING (order_id) LEFT JOIN category c USING (product_id)
  WHERE o.order_purchase_timestamp IS NOT NULL
), span AS (
  SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start FROM line
), total AS (
  SELECT s.month_start, coalesce(sum(price), 0) AS g, count(DISTINCT order_id) AS o, count(order_id) AS l
  FROM span s LEFT JOIN line USING (month_start) GROUP BY s.month_start
), mean AS (
  SELECT month_start, category, count(*) AS l, sum(price)::DOUBLE / count(*) AS price FROM line GROUP BY month_start, category
), price AS (
  SELECT a.month_start, sum(a.l * (a.price - b.price)) AS effect
  FROM mean a JOIN mean b ON a.category = b.category AND b.month_start = a.month_start - INTERVAL 1 MONTH
  GROUP BY a.month_start
), effect AS (
  SELECT a.month_start, a.g - b.g AS change, a.l > 0 AND b.l > 0 AS both_sold,
         (a.o - b.o) * b.g::DOUBLE / nullif(b.o, 0) AS orders,
         (a.l / nullif(a.o, 0) - b.l / nullif(b.o, 0)) * a.o * b.g::DOUBLE / nullif(b.l, 0) AS basket,
         coalesce(p.effect, 0) AS price
  FROM total a JOIN total b ON b.month_start = a.month_start - INTERVAL 1 MONTH
  LEFT JOIN price p ON p.month_start = a.month_start
)
SELECT month_start, change::DECIMAL(38, 2) AS gmv_change,
       CASE WHEN both_sold THEN round(orders, 2) END AS orders_effect,
       CASE WHEN both_sold THEN round(basket, 2) END AS basket_effect,
       CASE WHEN both_sold THEN round(change::DOUBLE - orders - basket - price, 2) END AS mix_effect,
       CASE WHEN both_sold THEN round(price, 2) END AS price_effect
FROM effect
