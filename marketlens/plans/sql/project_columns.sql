-- Order columns without the approval time, prefixed, with order_id renamed to id.
SELECT order_id AS id, customer_id AS o_customer_id, order_status AS o_order_status,
       order_purchase_timestamp AS o_order_purchase_timestamp, order_delivered_carrier_date AS o_order_delivered_carrier_date,
       order_delivered_customer_date AS o_order_delivered_customer_date,
       order_estimated_delivery_date AS o_order_estimated_delivery_date
FROM shop_orders
