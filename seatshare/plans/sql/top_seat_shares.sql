-- The six unit-years with the largest share of house seats.
WITH s AS (
  SELECT polity, code AS state, CAST(round_even(year / 10.0, 0) * 10 AS INTEGER) AS year, seats AS n_reps
  FROM unit_seats
), j AS (
  SELECT s.polity, s.state, s.year, s.n_reps, c.name AS state_name
  FROM s LEFT JOIN unit_codes c ON c.polity = s.polity AND c.code = s.state
), t AS (
  SELECT *, CAST(COALESCE(SUM(n_reps) OVER (PARTITION BY polity, year), 0) AS BIGINT) AS total_reps FROM j
), p AS (
  SELECT *, CASE WHEN total_reps = 0 THEN NULL ELSE n_reps / total_reps END AS relative_rep_power FROM t
), r AS (
  SELECT CAST(row_number() OVER (ORDER BY relative_rep_power DESC, polity, state, year, n_reps) AS INTEGER) AS rank,
         polity, state, year, n_reps, state_name, total_reps, relative_rep_power
  FROM p WHERE relative_rep_power IS NOT NULL
)
SELECT * FROM r WHERE rank <= 6
