-- One centroid per zip prefix with point counts and the most frequent state.
WITH g AS (SELECT *, geolocation_lat BETWEEN -90 AND 90 AND geolocation_lng BETWEEN -180 AND 180 AS ok FROM geolocation),
st AS (
  SELECT geolocation_zip_code_prefix AS z, geolocation_state AS s, count(*) AS n FROM g
  WHERE geolocation_state IS NOT NULL GROUP BY 1, 2),
best AS (SELECT z, arg_min(s, (-n, s)) AS state FROM st GROUP BY z)
SELECT geolocation_zip_code_prefix AS zip_code_prefix, count(*) AS points,
       count(DISTINCT (geolocation_lat, geolocation_lng)) AS distinct_points,
       count(*) FILTER (WHERE NOT ok) AS invalid_points,
       avg(geolocation_lat) FILTER (WHERE ok) AS centroid_lat, avg(geolocation_lng) FILTER (WHERE ok) AS centroid_lng,
       best.state
FROM g LEFT JOIN best ON best.z = g.geolocation_zip_code_prefix GROUP BY geolocation_zip_code_prefix, best.state
