-- Pairs of products that at least two people both bought.
WITH b AS (
  SELECT DISTINCT c.customer_unique_id AS p, i.product_id AS k
  FROM order_items i JOIN shop_orders o USING (order_id) JOIN customers c USING (customer_id)
  WHERE i.product_id IS NOT NULL AND c.customer_unique_id IS NOT NULL),
n AS (SELECT k, count(*) AS buyers FROM b GROUP BY k),
pairs AS (SELECT x.k AS a, y.k AS z, count(*) AS buyers FROM b x JOIN b y ON x.p = y.p AND x.k < y.k GROUP BY ALL HAVING count(*) >= 2)
SELECT a AS product_a, z AS product_b, pairs.buyers, na.buyers AS buyers_a, nb.buyers AS buyers_b,
       CAST(pairs.buyers * (SELECT count(DISTINCT p) FROM b) AS DOUBLE) / (na.buyers * nb.buyers) AS lift
FROM pairs JOIN n na ON na.k = a JOIN n nb ON nb.k = z
