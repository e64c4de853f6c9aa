-- Outline vertices of each unit joined to its population share and senator power, selected years.
WITH s AS (
  SELECT polity, code AS state, CAST(round_even(year / 10.0, 0) * 10 AS INTEGER) AS year, seats AS n_reps
  FROM unit_seats
), j AS (
  SELECT s.polity, s.state, s.year, s.n_reps, c.name AS state_name
  FROM s LEFT JOIN unit_codes c ON c.polity = s.polity AND c.code = s.state
), t AS (
  SELECT *, CAST(COALESCE(SUM(n_reps) OVER (PARTITION BY polity, year), 0) AS BIGINT) AS total_reps FROM j
), l AS (
  SELECT *, CASE WHEN total_reps = 0 THEN NULL ELSE n_reps / total_reps END AS relative_rep_power FROM t
), pj AS (
  SELECT p.polity, p.name, p.year,
         CAST(COALESCE(round_even(p.population - s.subgroup_pop + 0.6 * s.subgroup_pop, 0), p.population) AS BIGINT)
           AS apportioned_pop
  FROM unit_population p
  LEFT JOIN unit_subgroup s ON s.polity = p.polity AND s.name = p.name AND s.year = p.year
), pk AS (
  SELECT *, SUM(apportioned_pop) OVER (PARTITION BY polity, year) AS total_pop
  FROM pj WHERE apportioned_pop IS NOT NULL AND name <> 'Federation Total'
), r AS (
  SELECT polity, name, year, apportioned_pop,
         CASE WHEN total_pop = 0 THEN NULL ELSE apportioned_pop / total_pop END AS share_pop FROM pk
), rr AS (
  SELECT *, CASE WHEN share_pop > 0 THEN ln(2 / share_pop) END AS senator_power FROM r
), panel AS (
  SELECT COALESCE(l.polity, rr.polity) AS polity, COALESCE(l.state_name, rr.name) AS name,
         COALESCE(l.year, rr.year) AS year, rr.share_pop, rr.senator_power
  FROM l FULL JOIN rr
    ON l.polity IS NOT DISTINCT FROM rr.polity AND l.state_name IS NOT DISTINCT FROM rr.name
   AND l.year IS NOT DISTINCT FROM rr.year
), v AS (
  SELECT polity, array_to_string(list_transform(string_split(region, ' '), lambda w: array_to_string(list_transform(string_split(w, '-'), lambda v: upper(v[1]) || lower(v[2:])), '-')), ' ') AS name, long, lat, "group", "order" FROM map_vertices
), frame AS (
  SELECT p.polity, p.name, p.year, v.long, v.lat, v."group", v."order",
         CAST(round_even(p.share_pop * 100, 0) AS DOUBLE) AS share_pct, COALESCE(p.senator_power, 0) AS senator_power
  FROM panel p JOIN v ON v.polity = p.polity AND v.name = p.name
  WHERE p.year IN (1790, 1820, 1850, 1900, 1930, 1950, 1980, 1990, 2010)
)
SELECT * FROM frame
