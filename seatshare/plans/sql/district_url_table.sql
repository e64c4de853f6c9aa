-- Upper-district overview urls for every district number of each polity.
WITH n AS (SELECT polity, MAX(sd_id) AS n FROM district_facts GROUP BY 1)
SELECT polity, CAST(sd_id AS INTEGER) AS sd_id,
       'https://atlas.example/' || polity || '/upper-district-' || CAST(sd_id AS VARCHAR) || '/overview' AS sd_url
FROM n, LATERAL (SELECT unnest(range(1, n + 1)) AS sd_id)
