-- Category map with its positional columns named.
SELECT string_field_0 AS product_category_name, string_field_1 AS product_category_name_english
FROM category_translation
