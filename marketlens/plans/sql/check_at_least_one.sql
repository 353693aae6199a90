-- Product categories (NULL its own group) in which no product has a photo count.
SELECT product_category_name AS category_name, count(*) AS products
FROM products GROUP BY product_category_name HAVING count(product_photos_qty) = 0
