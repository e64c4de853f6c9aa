-- Log house representation index for every unit and census year.
WITH s AS (
  SELECT polity, code AS state, CAST(round_even(year / 10.0, 0) * 10 AS INTEGER) AS year, seats AS n_reps
  FROM unit_seats
), j AS (
  SELECT s.polity, s.state, s.year, s.n_reps, c.name AS state_name
  FROM s LEFT JOIN unit_codes c ON c.polity = s.polity AND c.code = s.state
), t AS (
  SELECT *, COALESCE(SUM(n_reps) OVER (PARTITION BY polity, year), 0) AS total_reps FROM j
), p AS (
  SELECT t.*, u.population FROM t
  LEFT JOIN unit_population u ON u.polity = t.polity AND u.name = t.state_name AND u.year = t.year
), q AS (
  SELECT *, COALESCE(SUM(population) OVER (PARTITION BY polity, year), 0) AS total_pop FROM p
), r AS (
  SELECT polity, state, year, n_reps, population,
         CASE WHEN total_reps = 0 THEN NULL ELSE n_reps / total_reps END AS seat_share,
         CASE WHEN total_pop = 0 THEN NULL ELSE population / total_pop END AS share_pop
  FROM q
)
SELECT *, CASE WHEN seat_share / share_pop > 0 THEN ln(seat_share / share_pop) END AS rep_index
FROM r
