-- Payment types on the deny list.
SELECT payment_type AS value, count(*) AS occurrences FROM order_payments WHERE payment_type IN ('not_defined') GROUP BY 1
