-- Municipality names after the replacements, or in full where two of a polity would be equal.
WITH n AS (
  SELECT DISTINCT polity, municipality,
         replace(replace(replace(replace(replace(replace(replace(replace(municipality,
           'bridge', 'brg'), 'ridge', 'rdg'), ' Junction', ' Jct'), ' Springs', ' Spgs'),
           ' Landing', ' Lndg'), ' Center', ' Ctr'), 's Location', ' Loc'), 'St. ', 'St ') AS short
  FROM municipal_estimates
)
SELECT polity, municipality,
       CASE WHEN COUNT(*) OVER (PARTITION BY polity, short) = 1 THEN short ELSE municipality END AS short_name
FROM n
