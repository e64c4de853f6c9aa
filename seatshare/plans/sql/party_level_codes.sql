-- Delegation party labels as ordered category levels, sorted and reversed.
WITH d AS (
  SELECT polity, state,
         CASE COUNT(*) FILTER (WHERE party = 'Democrat')
           WHEN 2 THEN 'Democrat' WHEN 1 THEN 'Split / Other' WHEN 0 THEN 'Republican' END AS party
  FROM legislators WHERE type = 'sen' GROUP BY 1, 2
), l AS (
  SELECT party, CAST(row_number() OVER (ORDER BY party COLLATE "C") AS INTEGER) AS level
  FROM (SELECT DISTINCT party FROM d WHERE party IS NOT NULL)
), n AS (SELECT COUNT(*) AS k FROM l)
SELECT d.polity, d.state, d.party, l.level, CAST(n.k + 1 - l.level AS INTEGER) AS level_rev
FROM d LEFT JOIN l ON l.party = d.party CROSS JOIN n
