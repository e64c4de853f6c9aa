-- Every unit-year of every polity in one order by log house index, highest first.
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
         (n_reps / NULLIF(total_reps, 0)) / NULLIF(population / NULLIF(total_pop, 0), 0) AS ratio
  FROM q
), li AS (
  SELECT polity, state, year, n_reps, population, CASE WHEN ratio > 0 THEN ln(ratio) END AS rep_index FROM r
)
SELECT CAST(row_number() OVER (ORDER BY rep_index DESC, polity, state, year, population ASC NULLS LAST) AS BIGINT)
         AS global_rank,
       polity, state, year, population, rep_index
FROM li WHERE rep_index IS NOT NULL
