-- Products with a listing fault by the sales that depend on them.
WITH faults AS (
  SELECT p.product_id, coalesce(t.string_field_1, 'Uncategorized') AS category_name,
         p.product_category_name IS NULL OR coalesce(p.product_name_lenght, 0) = 0 OR coalesce(p.product_description_lenght, 0) = 0
           OR coalesce(p.product_photos_qty, 0) = 0 AS is_error,
         coalesce(p.product_description_lenght < 50, false) OR coalesce(p.product_photos_qty < 3, false) AS is_warning
  FROM products p LEFT JOIN category_translation t ON t.string_field_0 = p.product_category_name),
rows AS (
  SELECT product_id, category_name, CASE WHEN is_error THEN 'error' ELSE 'warning' END AS severity,
         coalesce((SELECT sum(price) FROM order_items i WHERE i.product_id = f.product_id), 0) AS gmv
  FROM faults f WHERE is_error OR is_warning)
SELECT *, row_number() OVER w AS priority, CAST(sum(gmv) OVER w AS DOUBLE) / nullif(CAST(sum(gmv) OVER () AS DOUBLE), 0) AS cumulative_share
FROM rows WINDOW w AS (ORDER BY gmv DESC, product_id ROWS UNBOUNDED PRECEDING)
