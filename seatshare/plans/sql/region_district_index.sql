-- Regions as districts and nations as places, with customers as the population.
WITH pop AS (SELECT c_nationkey, COUNT(*) AS customers FROM customer GROUP BY 1),
per_region AS (
  SELECT x.n_regionkey AS r_regionkey, SUM(p.customers) AS pop
  FROM nation x JOIN pop p ON p.c_nationkey = x.n_nationkey GROUP BY 1
), s AS (
  SELECT *, pop / SUM(pop) OVER () AS pop_share FROM per_region
), i AS (
  SELECT *, (1.0 / (SELECT COUNT(*) FROM region)) / NULLIF(pop_share, 0) - 1 AS idx FROM s
)
SELECT CAST(i.r_regionkey AS INTEGER) AS r_regionkey, r.r_name, CAST(i.pop AS BIGINT) AS pop, i.pop_share, i.idx,
       CASE WHEN i.idx > 0.05 THEN 'Overrepresented' WHEN i.idx < -0.05 THEN 'Underrepresented'
            WHEN i.idx IS NOT NULL THEN 'Directly Represented' END AS band
FROM i LEFT JOIN region r ON r.r_regionkey = i.r_regionkey
