-- Distinct order statuses, most frequent first.
SELECT order_status AS value, count(*) AS occurrences,
       row_number() OVER (ORDER BY count(*) DESC, order_status ASC) AS rank
FROM shop_orders WHERE order_status IS NOT NULL GROUP BY order_status
