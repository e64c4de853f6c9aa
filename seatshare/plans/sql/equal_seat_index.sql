-- Log index of an equal senate seat share (one of 50) against each unit's population share.
WITH k AS (
  SELECT polity, name, year, population FROM unit_population
  WHERE population IS NOT NULL AND name <> 'Federation Total'
), t AS (
  SELECT *, SUM(population) OVER (PARTITION BY polity, year) AS total_pop FROM k
), s AS (
  SELECT polity, name, year, population,
         CASE WHEN total_pop = 0 THEN NULL ELSE population / total_pop END AS share_pop FROM t
), i AS (
  SELECT *, CASE WHEN share_pop > 0 THEN ln((1.0 / 50) / share_pop) END AS senate_rep_index FROM s
)
SELECT *, CASE WHEN senate_rep_index > ln(1 / 0.95) THEN 'Overrepresented'
               WHEN senate_rep_index < ln(1 / 1.05) THEN 'Underrepresented'
               WHEN senate_rep_index IS NOT NULL THEN 'One person, one vote' END AS s_ri_cat
FROM i
