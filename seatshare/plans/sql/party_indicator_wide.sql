-- One row per senator with a 0/1 indicator column per party word.
SELECT member_id, full_name, polity, state,
       CAST(party = 'Democrat' AS INTEGER) AS "Democrat",
       CAST(party = 'Republican' AS INTEGER) AS "Republican",
       CAST(party = 'Independent' AS INTEGER) AS "Independent",
       CAST(party = 'Libertarian' AS INTEGER) AS "Libertarian"
FROM legislators WHERE type = 'sen'
