-- Addresses of a person with the period in which they ordered from each.
WITH pairs AS (
  SELECT c.*, o.order_purchase_timestamp AS ts, customer_zip_code_prefix || '/' || customer_state AS address
  FROM customers c JOIN shop_orders o USING (customer_id)),
marked AS (
  SELECT *, CASE WHEN lag(address) OVER w IS DISTINCT FROM address THEN 1 ELSE 0 END AS moved
  FROM pairs WINDOW w AS (PARTITION BY customer_unique_id ORDER BY ts, customer_id)),
numbered AS (SELECT *, sum(moved) OVER (PARTITION BY customer_unique_id ORDER BY ts, customer_id ROWS UNBOUNDED PRECEDING) AS version FROM marked),
runs AS (
  SELECT customer_unique_id, CAST(version AS BIGINT) AS version, min(customer_zip_code_prefix) AS customer_zip_code_prefix,
         last(customer_city ORDER BY ts, customer_id) AS customer_city, min(customer_state) AS customer_state, min(ts) AS valid_from, count(*) AS orders_count
  FROM numbered GROUP BY customer_unique_id, version)
SELECT * EXCLUDE (orders_count), lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current, orders_count
FROM runs WINDOW w AS (PARTITION BY customer_unique_id ORDER BY version)
