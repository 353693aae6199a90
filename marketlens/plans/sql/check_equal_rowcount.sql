-- Orders and buyer rows have the same number of rows.
SELECT a AS rows_a, b AS rows_b, CAST(abs(a - b) AS BIGINT) AS failures, a = b AS passed
FROM (SELECT (SELECT count(*) FROM shop_orders) AS a, (SELECT count(*) FROM customers) AS b)
