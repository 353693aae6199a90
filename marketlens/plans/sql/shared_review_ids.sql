-- Review ids attached to two or more orders.
SELECT r.review_id, count(DISTINCT r.order_id) AS orders, count(*) AS rows, count(DISTINCT c.customer_unique_id) AS persons
FROM order_reviews r LEFT JOIN shop_orders o ON o.order_id = r.order_id LEFT JOIN customers c ON c.customer_id = o.customer_id
WHERE r.review_id IS NOT NULL GROUP BY r.review_id HAVING count(DISTINCT r.order_id) >= 2
