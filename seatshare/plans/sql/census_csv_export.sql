-- Data rows written for each of the four national CSV outputs.
SELECT 'population' AS output, COUNT(*) AS rows_written FROM unit_population
UNION ALL
SELECT 'subgroup', COUNT(*) FROM unit_subgroup
UNION ALL
-- The seat panel has one row per seat row and matching code row (left join).
SELECT 'seats', COUNT(*)
FROM unit_seats s LEFT JOIN unit_codes c ON c.polity = s.polity AND c.code = s.code
UNION ALL
-- The census panel has one row per population row and matching subgroup row (left join).
SELECT 'census', COUNT(*)
FROM unit_population p
LEFT JOIN unit_subgroup g ON g.polity = p.polity AND g.name = p.name AND g.year = p.year
