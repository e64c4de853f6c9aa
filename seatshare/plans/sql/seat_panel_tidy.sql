-- Tidy seat panel: apportionment years rounded half-even to census years,
-- unit names from the code lookup, house size per polity and census year.
WITH s AS (
  SELECT polity, code AS state, CAST(round_even(year / 10.0, 0) * 10 AS INTEGER) AS year, seats AS n_reps
  FROM unit_seats
), j AS (
  SELECT s.polity, s.state, s.year, s.n_reps, c.name AS state_name
  FROM s LEFT JOIN unit_codes c ON c.polity = s.polity AND c.code = s.state
)
SELECT polity, state, year, n_reps, state_name,
       CAST(COALESCE(SUM(n_reps) OVER (PARTITION BY polity, year), 0) AS BIGINT) AS total_reps
FROM j
