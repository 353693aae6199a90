-- The integers 1..n, n being the number of sellers (at least 1).
SELECT CAST(range AS BIGINT) AS generated_number FROM range(1, greatest((SELECT count(*) FROM sellers), 1) + 1)
