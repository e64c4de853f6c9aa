-- Population joined to the subgroup panel, with free and weighted population.
WITH j AS (
  SELECT p.polity, p.name, p.year, p.population, s.subgroup_pop,
         p.population - s.subgroup_pop AS free_pop
  FROM unit_population p
  LEFT JOIN unit_subgroup s ON s.polity = p.polity AND s.name = p.name AND s.year = p.year
)
SELECT polity, name, year, population, subgroup_pop, free_pop,
       CAST(COALESCE(round_even(free_pop + 0.6 * subgroup_pop, 0), population) AS BIGINT) AS apportioned_pop
FROM j
