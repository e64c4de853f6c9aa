-- District and place pairs listed more than once in the crosswalk.
WITH facts AS (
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
)
SELECT polity, sd_id, town, CAST(COUNT(*) AS BIGINT) AS n FROM crosswalk GROUP BY 1, 2, 3 HAVING COUNT(*) >= 2
