-- Totals of the four national outputs per polity and year; total rows give a year but no amount.
WITH v AS (
  SELECT polity, year, name, population AS pop, NULL AS sub, NULL AS app, NULL AS reps FROM unit_population
  UNION ALL
  SELECT polity, year, name, NULL, subgroup_pop, NULL, NULL FROM unit_subgroup
  UNION ALL
  SELECT p.polity, p.year, p.name, NULL, NULL,
         CAST(COALESCE(round_even(p.population - s.subgroup_pop + 0.6 * s.subgroup_pop, 0), p.population) AS BIGINT), NULL
  FROM unit_population p
  LEFT JOIN unit_subgroup s ON s.polity = p.polity AND s.name = p.name AND s.year = p.year
  UNION ALL
  SELECT u.polity, CAST(round_even(u.year / 10.0, 0) * 10 AS INTEGER), c.name, NULL, NULL, NULL, u.seats
  FROM unit_seats u LEFT JOIN unit_codes c ON c.polity = u.polity AND c.code = u.code
), counted AS (
  SELECT polity, year, name IS NOT DISTINCT FROM 'Federation Total' AS total_row, pop, sub, app, reps FROM v
)
SELECT polity, year,
       CAST(SUM(pop) FILTER (NOT total_row) AS BIGINT) AS total_pop,
       CAST(SUM(sub) FILTER (NOT total_row) AS BIGINT) AS total_subgroup_pop,
       CAST(SUM(app) FILTER (NOT total_row) AS BIGINT) AS total_apportioned_pop,
       CAST(SUM(reps) FILTER (NOT total_row) AS BIGINT) AS total_reps
FROM counted GROUP BY polity, year
