-- One row per order line with keys found through its parents.
SELECT md5(i.order_id || '-' || CAST(i.order_item_id AS VARCHAR)) AS order_item_key, i.order_id, i.order_item_id,
       CASE WHEN c.customer_unique_id IS NOT NULL THEN md5(c.customer_unique_id) END AS customer_key,
       CASE WHEN p.product_id IS NOT NULL THEN md5(p.product_id) END AS product_key,
       CASE WHEN s.seller_id IS NOT NULL THEN md5(s.seller_id) END AS seller_key,
       o.order_purchase_timestamp, i.price, i.freight_value
FROM order_items i
LEFT JOIN shop_orders o ON o.order_id = i.order_id
LEFT JOIN customers c ON c.customer_id = o.customer_id
LEFT JOIN products p ON p.product_id = i.product_id
LEFT JOIN sellers s ON s.seller_id = i.seller_id
