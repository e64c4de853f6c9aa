-- Subgroup fraction of each unit's population and the population the weight removes.
SELECT p.polity, p.name, p.year, p.population, s.subgroup_pop,
       CASE WHEN p.population = 0 THEN NULL ELSE s.subgroup_pop / p.population END AS subgroup_frac,
       CAST(p.population - round_even(p.population - s.subgroup_pop + 0.6 * s.subgroup_pop, 0) AS BIGINT) AS removed
FROM unit_population p
LEFT JOIN unit_subgroup s ON s.polity = p.polity AND s.name = p.name AND s.year = p.year
WHERE p.name <> 'Federation Total'
