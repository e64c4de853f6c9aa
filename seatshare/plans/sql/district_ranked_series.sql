-- Upper districts positioned by number with their senate index and outlier label.
WITH pop17 AS (
  SELECT lower(polity) AS polity, lower(county) AS county, lower(municipality) AS municipality, '2017' AS year,
         CASE WHEN regexp_full_match(trim(replace(est_2017, ',', '')), '[+-]?[0-9]+')
              THEN TRY_CAST(replace(est_2017, ',', '') AS BIGINT) END AS pop
  FROM municipal_estimates
  WHERE polity IS NOT NULL AND county IS NOT NULL AND municipality IS NOT NULL
    AND est_2000 IS NOT NULL AND est_2010 IS NOT NULL AND est_2017 IS NOT NULL
), facts AS (
  SELECT polity, sd_id,
         lower(regexp_replace(trim(regexp_replace(category, '[\r\n]', '', 'g')), ':', '')) AS category,
         unnest(string_split(regexp_replace(value, '[\r\n]', '', 'g'), ', ')) AS piece
  FROM district_facts
), crosswalk AS (
  SELECT polity, sd_id, category,
         CASE category WHEN 'locations' THEN lower(piece) || ' location'
                       WHEN 'purchases' THEN lower(piece) || ' purchase'
                       WHEN 'grants' THEN lower(piece) || ' grant'
                       ELSE lower(piece) END AS town
  FROM facts
  WHERE category IN ('grants', 'locations', 'purchases', 'towns', 'townships', 'unincorporated places',
                     'location', 'cities', 'town')
), dpop AS (
  SELECT c.polity, c.sd_id,
         CASE WHEN COUNT(*) = COUNT(p.pop) THEN SUM(p.pop) END AS pop
  FROM crosswalk c JOIN pop17 p ON p.polity = lower(c.polity) AND p.municipality = c.town
  GROUP BY 1, 2
), dsi AS (
  SELECT polity, sd_id, CAST(pop AS BIGINT) AS pop, CAST(SUM(pop) OVER (PARTITION BY polity) AS BIGINT) AS total_pop
  FROM dpop
), dsi2 AS (
  SELECT *, pop / NULLIF(total_pop, 0) AS share_pop FROM dsi
), dsi3 AS (
  SELECT *, (1.0 / 24) / NULLIF(share_pop, 0) - 1 AS senate_rep_index FROM dsi2
), district AS (
  SELECT *, CASE WHEN senate_rep_index > 0.05 THEN 'Overrepresented'
                 WHEN senate_rep_index < -0.05 THEN 'Underrepresented'
                 WHEN senate_rep_index IS NOT NULL THEN 'Directly Represented' END AS rep_group
  FROM dsi3
)
SELECT polity, sd_id, sd_id AS position, senate_rep_index, rep_group,
       CASE WHEN senate_rep_index > 20 THEN 'District ' || CAST(sd_id AS VARCHAR) || ': '
            || CAST(CAST(round_even(senate_rep_index, 0) AS DECIMAL(38, 0)) AS VARCHAR) END AS label
FROM district
