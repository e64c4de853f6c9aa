-- Unit names that fail to join between the population, subgroup and seat tables.
WITH p AS (SELECT DISTINCT polity, name FROM unit_population WHERE name <> 'Federation Total'),
     s AS (SELECT DISTINCT polity, name FROM unit_subgroup),
     r AS (SELECT DISTINCT c.polity, c.name FROM unit_codes c
           JOIN (SELECT DISTINCT polity, code FROM unit_seats) x ON x.polity = c.polity AND x.code = c.code)
SELECT polity, name, 'subgroup_only' AS problem FROM (SELECT * FROM s EXCEPT SELECT * FROM p)
UNION ALL
SELECT polity, name, 'no_seats' FROM (SELECT * FROM p EXCEPT SELECT * FROM r)
UNION ALL
SELECT polity, name, 'no_population' FROM (SELECT * FROM r EXCEPT SELECT * FROM p)
