-- Each seller's mean stage hours against the unweighted mean of its state's sellers.
WITH l AS (
  SELECT md5(s.seller_id) AS seller_key, s.seller_state,
         date_sub('hour', o.order_approved_at, o.order_delivered_carrier_date) AS dispatch,
         date_sub('hour', o.order_delivered_carrier_date, o.order_delivered_customer_date) AS transit,
         date_sub('hour', o.order_estimated_delivery_date, o.order_delivered_customer_date) AS delay
  FROM order_items i JOIN sellers s ON s.seller_id = i.seller_id LEFT JOIN shop_orders o ON o.order_id = i.order_id),
m AS (SELECT seller_key, seller_state, avg(dispatch) AS dispatch, avg(transit) AS transit, avg(delay) AS delay FROM l GROUP BY 1, 2),
u AS (SELECT seller_key, seller_state, 'dispatch' AS stage, dispatch AS v FROM m
      UNION ALL SELECT seller_key, seller_state, 'transit', transit FROM m
      UNION ALL SELECT seller_key, seller_state, 'delay', delay FROM m),
st AS (SELECT seller_state, stage, avg(v) AS sv FROM u WHERE seller_state IS NOT NULL GROUP BY 1, 2)
SELECT u.seller_key, u.seller_state, u.stage, round(u.v, 1) AS seller_hours, round(st.sv, 1) AS state_hours,
       CASE WHEN u.v IS NULL OR st.sv IS NULL THEN NULL WHEN u.v < st.sv - 1e-9 THEN 'better'
            WHEN u.v > st.sv + 1e-9 THEN 'worse' ELSE 'equal' END AS verdict
FROM u LEFT JOIN st ON st.seller_state = u.seller_state AND st.stage = u.stage
