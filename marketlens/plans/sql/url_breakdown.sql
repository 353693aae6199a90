-- Pages per host, path and traffic source parsed from the URL.
WITH u AS (SELECT replace(replace(url, 'http://', ''), 'https://', '') AS s, url FROM pages WHERE url IS NOT NULL)
SELECT split_part(split_part(s, '/', 1), '?', 1) AS host,
       CASE WHEN strpos(s, '/') = 0 THEN '' ELSE split_part(substr(s, strpos(s, '/') + 1), '?', 1) END AS path,
       nullif(regexp_extract(url, '[?&]utm_source=([^&]*)', 1), '') AS source,
       count(*) AS pages
FROM u GROUP BY 1, 2, 3
