-- GMV, orders and buyers per buyer state at order time and purchase month.
SELECT c.customer_state, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month_start,
       CAST(sum(i.price) AS DECIMAL(38,2)) AS gmv, count(DISTINCT i.order_id) AS orders_count,
       count(DISTINCT c.customer_unique_id) AS buyers
FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id LEFT JOIN customers c ON c.customer_id = o.customer_id
GROUP BY 1, 2
