-- Recency, frequency and spending of every buyer, each scored 1 to 5 by the share of buyers who do worse.
WITH persons AS (
  SELECT customer_unique_id, max(CAST(order_purchase_timestamp AS DATE)) AS day, count(DISTINCT order_id) AS orders_count, sum(price) AS gmv
  FROM order_items JOIN shop_orders USING (order_id) JOIN customers USING (customer_id) GROUP BY customer_unique_id),
measured AS (SELECT customer_unique_id, (SELECT max(day) FROM persons) - day AS recency_days, orders_count, gmv FROM persons)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY orders_count) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY gmv) - 1) // count(*) OVER () AS monetary_score
FROM measured
