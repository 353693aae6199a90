-- Weight and three dimensions of each product as rows.
SELECT product_id, 'product_weight_g' AS field_name, product_weight_g AS value FROM products
UNION ALL SELECT product_id, 'product_length_cm', product_length_cm FROM products
UNION ALL SELECT product_id, 'product_height_cm', product_height_cm FROM products
UNION ALL SELECT product_id, 'product_width_cm', product_width_cm FROM products
