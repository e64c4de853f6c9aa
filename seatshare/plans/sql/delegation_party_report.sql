-- Senate delegation party of each unit attached to its representation indices.
WITH s AS (
  SELECT polity, code AS state, CAST(round_even(year / 10.0, 0) * 10 AS INTEGER) AS year, seats AS n_reps
  FROM unit_seats
), j AS (
  SELECT s.polity, s.state, s.year, s.n_reps, c.name AS state_name
  FROM s LEFT JOIN unit_codes c ON c.polity = s.polity AND c.code = s.state
), t AS (
  SELECT *, CAST(COALESCE(SUM(n_reps) OVER (PARTITION BY polity, year), 0) AS BIGINT) AS total_reps FROM j
), p AS (
  SELECT t.*, u.population FROM t
  LEFT JOIN unit_population u ON u.polity = t.polity AND u.name = t.state_name AND u.year = t.year
  WHERE t.year IN (1800, 1870, 1940, 2010)
), q AS (
  SELECT *, CAST(COALESCE(SUM(population) OVER (PARTITION BY polity, year), 0) AS BIGINT) AS total_pop FROM p
), r AS (
  SELECT *, CASE WHEN total_pop = 0 THEN NULL ELSE population / total_pop END AS share_pop FROM q
), i AS (
  SELECT *,
         CASE WHEN (n_reps / NULLIF(total_reps, 0)) / NULLIF(share_pop, 0) > 0
              THEN ln((n_reps / NULLIF(total_reps, 0)) / NULLIF(share_pop, 0)) END AS rep_index,
         CASE WHEN share_pop > 0 THEN ln((1.0 / 50) / share_pop) END AS senate_rep_index
  FROM r
), report AS (
  SELECT polity, state, year, n_reps, state_name, total_reps, population, total_pop, share_pop,
         rep_index, senate_rep_index,
         CASE WHEN rep_index > ln(1 / 0.95) THEN 'Overrepresented'
              WHEN rep_index < ln(1 / 1.05) THEN 'Underrepresented'
              WHEN rep_index IS NOT NULL THEN 'One person, one vote' END AS h_ri_cat,
         CASE WHEN senate_rep_index > ln(1 / 0.95) THEN 'Overrepresented'
              WHEN senate_rep_index < ln(1 / 1.05) THEN 'Underrepresented'
              WHEN senate_rep_index IS NOT NULL THEN 'One person, one vote' END AS s_ri_cat,
         COALESCE(state, 'NA') || ': '
           || COALESCE(regexp_replace(regexp_replace(
                CAST(CAST(round_even(share_pop * 100, 2) AS DECIMAL(38, 2)) AS VARCHAR), '0+$', ''), '\.$', ''), 'NA')
           || '%, RI: '
           || COALESCE(regexp_replace(regexp_replace(
                CAST(CAST(round_even(senate_rep_index, 2) AS DECIMAL(38, 2)) AS VARCHAR), '0+$', ''), '\.$', ''), 'NA')
           AS label
  FROM i
), dele AS (
  SELECT polity, state, CAST(COUNT(*) FILTER (WHERE party = 'Democrat') AS BIGINT) AS n_dem
  FROM legislators WHERE type = 'sen' GROUP BY 1, 2
), dp AS (
  SELECT *, CASE n_dem WHEN 2 THEN 'Democrat' WHEN 1 THEN 'Split / Other' WHEN 0 THEN 'Republican' END AS party
  FROM dele
), dr AS (
  SELECT dp.polity, dp.state, dp.n_dem, dp.party, report.year, report.share_pop, report.rep_index,
         report.senate_rep_index
  FROM dp LEFT JOIN report ON report.polity = dp.polity AND report.state = dp.state
)
SELECT * FROM dr
