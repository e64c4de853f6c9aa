-- Outline vertices projected with a spherical Albers equal-area conic per polity.
WITH origin AS (
  SELECT polity, radians((MIN(long) + MAX(long)) / 2) AS lon0, radians((MIN(lat) + MAX(lat)) / 2) AS lat0
  FROM map_vertices GROUP BY 1
), cone AS (
  SELECT (sin(radians(39)) + sin(radians(45))) / 2 AS n,
         cos(radians(39)) ^ 2 + (sin(radians(39)) + sin(radians(45))) * sin(radians(39)) AS c
), pv AS (
  SELECT v."order", v."group", v.polity, v.region, v.long, v.lat, o.lon0, o.lat0, cone.n, cone.c,
         CASE WHEN cone.c - 2 * cone.n * sin(radians(v.lat)) >= 0
              THEN sqrt(cone.c - 2 * cone.n * sin(radians(v.lat))) / cone.n END AS r,
         CASE WHEN cone.c - 2 * cone.n * sin(o.lat0) >= 0 THEN sqrt(cone.c - 2 * cone.n * sin(o.lat0)) / cone.n END AS r0
  FROM map_vertices v JOIN origin o ON o.polity = v.polity CROSS JOIN cone
)
SELECT "order", "group", polity, region, r * sin(n * (radians(long) - lon0)) AS x,
       r0 - r * cos(n * (radians(long) - lon0)) AS y
FROM pv
