-- Buyer and seller addresses in one table tagged by source.
SELECT 'customers' AS source_table, customer_id AS party_id, customer_zip_code_prefix AS zip_code_prefix,
       customer_city AS city, customer_state AS state FROM customers
UNION ALL SELECT 'sellers', seller_id, seller_zip_code_prefix, seller_city, seller_state FROM sellers
