-- Per photo count, whether at least 95% of products carry a category.
SELECT product_photos_qty AS photos_qty, count(*) AS rows, count(product_category_name) AS non_null,
       CAST(count(product_category_name) AS DOUBLE) / count(*) AS proportion,
       CAST(count(product_category_name) AS DOUBLE) / count(*) BETWEEN 0.95 AND 1 AS passed
FROM products GROUP BY product_photos_qty
