-- Senator power rescaled to colour positions per polity: linear 0..1 and diverging around zero.
WITH j AS (
  SELECT p.polity, p.name, p.year,
         CAST(COALESCE(round_even(p.population - s.subgroup_pop + 0.6 * s.subgroup_pop, 0), p.population) AS BIGINT)
           AS apportioned_pop
  FROM unit_population p
  LEFT JOIN unit_subgroup s ON s.polity = p.polity AND s.name = p.name AND s.year = p.year
), k AS (
  SELECT *, SUM(apportioned_pop) OVER (PARTITION BY polity, year) AS total_pop
  FROM j WHERE apportioned_pop IS NOT NULL AND name <> 'Federation Total'
), v AS (
  SELECT polity, name, year,
         CASE WHEN apportioned_pop / NULLIF(total_pop, 0) > 0 THEN ln(2 / (apportioned_pop / total_pop)) END
           AS senator_power
  FROM k
), e AS (
  SELECT *, MIN(senator_power) OVER (PARTITION BY polity) AS lo, MAX(senator_power) OVER (PARTITION BY polity) AS hi,
         MAX(abs(senator_power)) OVER (PARTITION BY polity) AS m
  FROM v
)
SELECT polity, name, year, senator_power,
       CASE WHEN senator_power IS NULL THEN NULL WHEN hi = lo THEN 0.5 ELSE (senator_power - lo) / (hi - lo) END
         AS fill_linear,
       CASE WHEN senator_power IS NULL THEN NULL WHEN m = 0 THEN 0.5 ELSE 0.5 + senator_power / (2 * m) END
         AS fill_diverging
FROM e
