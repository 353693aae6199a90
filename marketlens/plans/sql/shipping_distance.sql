-- Mean seller-to-buyer great-circle distance (km) of lines per seller and buyer state.
WITH cent AS (
  SELECT geolocation_zip_code_prefix AS z, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng FROM geolocation
  WHERE geolocation_lat BETWEEN -90 AND 90 AND geolocation_lng BETWEEN -180 AND 180 GROUP BY 1),
l AS (
  SELECT s.seller_state, c.customer_state, sc.lat AS lat1, sc.lng AS lng1, cc.lat AS lat2, cc.lng AS lng2
  FROM order_items i JOIN sellers s ON s.seller_id = i.seller_id JOIN cent sc ON sc.z = s.seller_zip_code_prefix
  JOIN shop_orders o ON o.order_id = i.order_id JOIN customers c ON c.customer_id = o.customer_id
  JOIN cent cc ON cc.z = c.customer_zip_code_prefix)
SELECT seller_state, customer_state, count(*) AS lines,
       avg(2 * 3961 * asin(sqrt(pow(sin(radians(lat2 - lat1) / 2), 2)
           + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin(radians(lng2 - lng1) / 2), 2))) * 1.60934) AS avg_distance_km
FROM l GROUP BY 1, 2
