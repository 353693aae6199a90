-- Lines per price bucket of width 50 between 0 and 500, with underflow (0) and overflow (11) buckets.
WITH b AS (SELECT CASE WHEN price < 0 THEN 0 WHEN price >= 500 THEN 11 ELSE CAST(floor(price / 50) AS BIGINT) + 1 END AS bucket
           FROM order_items WHERE price IS NOT NULL)
SELECT CAST(bucket AS BIGINT) AS bucket, CASE WHEN bucket >= 1 THEN (bucket - 1) * 50.0 END AS lower_bound,
       CASE WHEN bucket <= 10 THEN bucket * 50.0 END AS upper_bound, count(*) AS lines
FROM b GROUP BY bucket
