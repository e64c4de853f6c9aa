-- Complete municipal estimate rows, lowercased, for the 2017 estimate.
WITH pop17 AS (
  SELECT lower(polity) AS polity, lower(county) AS county, lower(municipality) AS municipality, '2017' AS year,
         CASE WHEN regexp_full_match(trim(replace(est_2017, ',', '')), '[+-]?[0-9]+')
              THEN TRY_CAST(replace(est_2017, ',', '') AS BIGINT) END AS pop
  FROM municipal_estimates
  WHERE polity IS NOT NULL AND county IS NOT NULL AND municipality IS NOT NULL
    AND est_2000 IS NOT NULL AND est_2010 IS NOT NULL AND est_2017 IS NOT NULL
)
SELECT * FROM pop17
