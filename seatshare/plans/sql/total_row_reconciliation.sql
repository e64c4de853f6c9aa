-- Each polity's published total row against the sum of its units per census year.
WITH k AS (SELECT DISTINCT polity, year FROM unit_population),
     t AS (SELECT polity, year, MAX(population) AS reported FROM unit_population
           WHERE name = 'Federation Total' GROUP BY 1, 2),
     u AS (SELECT polity, year, SUM(population) AS units_sum
           FROM (SELECT DISTINCT polity, name, year, population FROM unit_population WHERE name <> 'Federation Total')
           GROUP BY 1, 2)
SELECT k.polity, k.year, CAST(t.reported AS BIGINT) AS reported, CAST(u.units_sum AS BIGINT) AS units_sum,
       CAST(t.reported - u.units_sum AS BIGINT) AS difference
FROM k LEFT JOIN t ON t.polity = k.polity AND t.year = k.year
       LEFT JOIN u ON u.polity = k.polity AND u.year = k.year
