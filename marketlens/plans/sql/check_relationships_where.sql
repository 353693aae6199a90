-- One-star reviews whose order is not a delivered order.
SELECT r.review_id, r.order_id, (SELECT max(o.order_status) FROM shop_orders o WHERE o.order_id = r.order_id) AS parent_status
FROM order_reviews r
WHERE trim(r.review_score) = '1' AND r.order_id IS NOT NULL
  AND r.order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_status = 'delivered' AND order_id IS NOT NULL)
