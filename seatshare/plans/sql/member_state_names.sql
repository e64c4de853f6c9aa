-- Senators with their unit code replaced by the unit name where the lookup knows it.
SELECT l.member_id, l.full_name, l.polity, l.state, l.party, COALESCE(c.name, l.state) AS state_name
FROM legislators l LEFT JOIN unit_codes c ON c.polity = l.polity AND c.code = l.state
WHERE l.type = 'sen'
