-- Weighted population of every unit-year under subgroup weights 0, 0.6 and 1.
WITH j AS (
  SELECT p.polity, p.name, p.year, p.population, s.subgroup_pop
  FROM unit_population p
  LEFT JOIN unit_subgroup s ON s.polity = p.polity AND s.name = p.name AND s.year = p.year
), w AS (SELECT unnest([0.0, 0.6, 1.0]) AS weight)
SELECT polity, name, year, CAST(weight AS DOUBLE) AS weight, population, subgroup_pop,
       CAST(COALESCE(round_even(population - subgroup_pop + weight * subgroup_pop, 0), population) AS BIGINT)
         AS weighted_pop
FROM j CROSS JOIN w
