-- Per state, fewer sellers than buyer rows (NULL states matched with each other).
WITH a AS (SELECT seller_state AS state, count(*) AS n FROM sellers GROUP BY 1),
b AS (SELECT customer_state AS state, count(*) AS n FROM customers GROUP BY 1),
j AS (SELECT coalesce(a.state, b.state) AS state, coalesce(a.n, 0) AS rows_a, coalesce(b.n, 0) AS rows_b
      FROM a FULL JOIN b ON a.state IS NOT DISTINCT FROM b.state)
SELECT state, CAST(rows_a AS BIGINT) AS rows_a, CAST(rows_b AS BIGINT) AS rows_b,
       CAST(CASE WHEN rows_a < rows_b THEN 0 WHEN rows_a = rows_b THEN 1 ELSE rows_a - rows_b END AS BIGINT) AS failures
FROM j
