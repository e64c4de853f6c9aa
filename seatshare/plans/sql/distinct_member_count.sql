-- Distinct lowercased member names and member-place rows per polity.
WITH pieces AS (
  SELECT lower(polity) AS polity, lower(county_id) AS county_id, lower(district_num) AS district_num,
         lower(rep_name) AS rep_name, lower(party) AS party,
         unnest(string_split(regexp_replace(lower(municipality), '\s*\([^)]*\)', '', 'g'), ', ')) AS piece
  FROM roster_rows
), roster AS (
  SELECT p.polity, p.county_id,
         CASE WHEN length(p.district_num) >= 2 THEN p.district_num ELSE lpad(p.district_num, 2, '0') END
           AS district_num,
         p.rep_name, p.party, regexp_replace(p.piece, '\p{P}', '', 'g') AS municipality,
         lower(h.county_name) AS county_name
  FROM pieces p
  LEFT JOIN county_headings h ON lower(h.polity) = p.polity AND h.county_id = p.county_id
)
SELECT upper(polity) AS polity, CAST(COUNT(DISTINCT rep_name) AS BIGINT) AS total_reps,
       CAST(COUNT(*) AS BIGINT) AS n_rows
FROM roster GROUP BY polity
