-- City names that are empty after trimming spaces.
SELECT 'customers' AS table_name, 'customer_city' AS column_name,
       count(*) FILTER (WHERE trim(customer_city, ' ') = '') AS failures FROM customers
UNION ALL SELECT 'sellers', 'seller_city', count(*) FILTER (WHERE trim(seller_city, ' ') = '') FROM sellers
UNION ALL SELECT 'geolocation', 'geolocation_city', count(*) FILTER (WHERE trim(geolocation_city, ' ') = '') FROM geolocation
