-- Units with two or more distinct apportionment years on one census year.
WITH d AS (SELECT DISTINCT polity, code, year FROM unit_seats)
SELECT polity, code, CAST(round_even(year / 10.0, 0) * 10 AS INTEGER) AS year,
       CAST(COUNT(DISTINCT year) AS BIGINT) AS n_apportionments,
       list_sort(list(DISTINCT year)) AS raw_years
FROM d
GROUP BY 1, 2, 3
HAVING COUNT(DISTINCT year) >= 2
