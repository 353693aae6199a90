-- Products with their English category and a hashed key.
SELECT md5(p.product_id) AS product_key, p.product_id, p.product_category_name,
       t.string_field_1 AS product_category_name_english, p.product_name_lenght AS product_name_length,
       p.product_description_lenght AS product_description_length, p.product_photos_qty, p.product_weight_g,
       p.product_length_cm, p.product_height_cm, p.product_width_cm
FROM products p LEFT JOIN category_translation t ON t.string_field_0 = p.product_category_name
