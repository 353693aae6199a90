-- Seven 0/1 listing-defect flags per product.
SELECT md5(p.product_id) AS product_key, t.string_field_1 AS product_category_name,
       CAST(CASE WHEN p.product_category_name IS NULL THEN 1 ELSE 0 END AS BIGINT) AS is_orphan,
       CAST(CASE WHEN p.product_category_name IS NOT NULL AND t.string_field_1 IS NULL THEN 1 ELSE 0 END AS BIGINT) AS missing_translation,
       CAST(CASE WHEN coalesce(p.product_name_lenght, 0) = 0 THEN 1 ELSE 0 END AS BIGINT) AS is_no_name,
       CAST(CASE WHEN coalesce(p.product_description_lenght, 0) = 0 THEN 1 ELSE 0 END AS BIGINT) AS is_no_description,
       CAST(CASE WHEN coalesce(p.product_photos_qty, 0) = 0 THEN 1 ELSE 0 END AS BIGINT) AS is_no_photo,
       CAST(CASE WHEN p.product_description_lenght < 50 THEN 1 ELSE 0 END AS BIGINT) AS is_too_short_descr,
       CAST(CASE WHEN p.product_photos_qty < 3 THEN 1 ELSE 0 END AS BIGINT) AS is_not_enough_photo
FROM products p LEFT JOIN category_translation t ON t.string_field_0 = p.product_category_name
