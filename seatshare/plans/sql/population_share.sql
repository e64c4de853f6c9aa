-- Each unit's share of its polity's weighted population per census year.
WITH j AS (
  SELECT p.polity, p.name, p.year,
         CAST(COALESCE(round_even(p.population - s.subgroup_pop + 0.6 * s.subgroup_pop, 0), p.population) AS BIGINT)
           AS apportioned_pop
  FROM unit_population p
  LEFT JOIN unit_subgroup s ON s.polity = p.polity AND s.name = p.name AND s.year = p.year
), k AS (
  SELECT * FROM j WHERE apportioned_pop IS NOT NULL AND name <> 'Federation Total'
), t AS (
  SELECT *, CAST(SUM(apportioned_pop) OVER (PARTITION BY polity, year) AS BIGINT) AS total_pop FROM k
)
SELECT polity, name, year, apportioned_pop, total_pop,
       CASE WHEN total_pop = 0 THEN NULL ELSE apportioned_pop / total_pop END AS share_pop
FROM t
