-- Payment types whose installment count never varies.
SELECT payment_type, min(payment_installments) AS constant_value, count(*) AS rows
FROM order_payments GROUP BY payment_type HAVING count(DISTINCT payment_installments) = 1
