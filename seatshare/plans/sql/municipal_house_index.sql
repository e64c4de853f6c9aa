-- Linear house index per municipality: member share against population share, with bands.
WITH pop17 AS (
  SELECT lower(polity) AS polity, lower(county) AS county, lower(municipality) AS municipality, '2017' AS year,
         CASE WHEN regexp_full_match(trim(replace(est_2017, ',', '')), '[+-]?[0-9]+')
              THEN TRY_CAST(replace(est_2017, ',', '') AS BIGINT) END AS pop
  FROM municipal_estimates
  WHERE polity IS NOT NULL AND county IS NOT NULL AND municipality IS NOT NULL
    AND est_2000 IS NOT NULL AND est_2010 IS NOT NULL AND est_2017 IS NOT NULL
), pieces AS (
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
), members AS (
  SELECT polity, COUNT(DISTINCT rep_name) AS total_reps FROM roster GROUP BY 1
), seats AS (
  SELECT r.polity, r.municipality, COUNT(*) AS n_reps, m.total_reps, COUNT(*) / m.total_reps AS share_reps
  FROM roster r JOIN members m ON m.polity = r.polity GROUP BY r.polity, r.municipality, m.total_reps
), joined AS (
  SELECT s.*, p.county, p.pop, SUM(p.pop) OVER (PARTITION BY s.polity) AS total_pop
  FROM seats s JOIN pop17 p ON p.polity = s.polity AND p.municipality = s.municipality
), idx AS (
  SELECT polity, municipality, CAST(n_reps AS BIGINT) AS n_reps, CAST(total_reps AS BIGINT) AS total_reps,
         share_reps, county, pop, CAST(total_pop AS BIGINT) AS total_pop,
         pop / NULLIF(total_pop, 0) AS share_pop
  FROM joined
), mhi AS (
  SELECT *, share_reps / NULLIF(share_pop, 0) - 1 AS house_rep_index FROM idx
), banded AS (
  SELECT *,
         CASE WHEN house_rep_index > 0.05 THEN 'Overrepresented'
              WHEN house_rep_index < -0.05 THEN 'Underrepresented'
              WHEN house_rep_index IS NOT NULL THEN 'Directly Represented' END AS rep_group,
         CASE WHEN house_rep_index > 20 THEN
           array_to_string(list_transform(string_split(municipality, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ')
           || ': ' || CAST(CAST(round_even(house_rep_index, 0) AS DECIMAL(38, 0)) AS VARCHAR) END AS label
  FROM mhi
)
SELECT polity, municipality, n_reps, total_reps, share_reps, county, pop, total_pop, share_pop,
       house_rep_index, rep_group, label
FROM banded
