-- Purchase days of a buyer state that do not follow its previous one by one day.
WITH days AS (SELECT DISTINCT customer_state, CAST(order_purchase_timestamp AS DATE) AS purchase_day FROM shop_orders JOIN customers USING (customer_id)),
pairs AS (SELECT *, lag(purchase_day) OVER (PARTITION BY customer_state ORDER BY purchase_day) AS previous_day FROM days)
SELECT * FROM pairs WHERE purchase_day <> previous_day + 1
