-- Payment sequence numbers that do not follow the previous one of the order by one.
WITH s AS (
  SELECT order_id, payment_sequential,
         lag(payment_sequential) OVER (PARTITION BY order_id ORDER BY payment_sequential) AS previous_value
  FROM order_payments WHERE payment_sequential IS NOT NULL)
SELECT order_id, payment_sequential, previous_value FROM s
WHERE previous_value IS NOT NULL AND payment_sequential <> previous_value + 1
