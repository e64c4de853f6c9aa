-- Municipal estimates unpivoted to one row per municipality and estimate year.
WITH u AS (
  SELECT polity, county, municipality, 2000 AS year, est_2000 AS t FROM municipal_estimates
  UNION ALL SELECT polity, county, municipality, 2010, est_2010 FROM municipal_estimates
  UNION ALL SELECT polity, county, municipality, 2017, est_2017 FROM municipal_estimates
)
SELECT polity, county, municipality, CAST(year AS INTEGER) AS year,
       CASE WHEN regexp_full_match(trim(replace(t, ',', '')), '[+-]?[0-9]+')
            THEN TRY_CAST(replace(t, ',', '') AS BIGINT) END AS estimate
FROM u
