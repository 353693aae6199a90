-- Listing error and warning shares and a 0 / 0.5 / 1 quality score per category and overall.
WITH f AS (
  SELECT coalesce(t.string_field_1, 'Uncategorized') AS cat,
         (p.product_category_name IS NULL OR coalesce(p.product_name_lenght, 0) = 0
          OR coalesce(p.product_description_lenght, 0) = 0 OR coalesce(p.product_photos_qty, 0) = 0) AS err,
         (coalesce(p.product_description_lenght < 50, false) OR coalesce(p.product_photos_qty < 3, false)) AS warn
  FROM products p LEFT JOIN category_translation t ON t.string_field_0 = p.product_category_name),
s AS (
  SELECT cat, CAST(err AS INT) AS e, CAST(warn AND NOT err AS INT) AS w,
         CASE WHEN err THEN 0 WHEN warn THEN 1 ELSE 2 END AS s2 FROM f),
g AS (
  SELECT cat AS category_name, false AS is_overall, count(*) AS n, sum(e) AS e, sum(w) AS w, sum(s2) AS s2 FROM s GROUP BY cat
  UNION ALL
  SELECT NULL, true, count(*), sum(e), sum(w), sum(s2) FROM s)
SELECT category_name, is_overall, CAST(n AS BIGINT) AS products,
       ((2 * CAST(e AS HUGEINT) * 10000 + n) // (2 * CAST(n AS HUGEINT))) / 10000.0 AS error_share,
       ((2 * CAST(w AS HUGEINT) * 10000 + n) // (2 * CAST(n AS HUGEINT))) / 10000.0 AS warning_share,
       ((CAST(s2 AS HUGEINT) * 10000 + n) // (2 * CAST(n AS HUGEINT))) / 10000.0 AS quality_score
FROM g
