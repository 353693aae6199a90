-- Values outside the declared lists for order status, payment type and review score.
SELECT 'shop_orders' AS table_name, 'order_status' AS column_name, order_status AS value, count(*) AS occurrences
FROM shop_orders WHERE order_status IS NOT NULL
  AND order_status NOT IN ('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing', 'created', 'approved')
GROUP BY order_status
UNION ALL
SELECT 'order_payments', 'payment_type', payment_type, count(*) FROM order_payments
WHERE payment_type IS NOT NULL AND payment_type NOT IN ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined')
GROUP BY payment_type
UNION ALL
SELECT 'order_reviews', 'review_score', CAST(TRY_CAST(trim(review_score) AS BIGINT) AS VARCHAR), count(*) FROM order_reviews
WHERE TRY_CAST(trim(review_score) AS BIGINT) IS NOT NULL AND TRY_CAST(trim(review_score) AS BIGINT) NOT IN (1, 2, 3, 4, 5)
GROUP BY 3
