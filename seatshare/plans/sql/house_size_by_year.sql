-- House size per polity and census year with the apportionments behind it.
SELECT polity, CAST(round_even(year / 10.0, 0) * 10 AS INTEGER) AS year,
       CAST(COALESCE(SUM(seats), 0) AS BIGINT) AS total_reps,
       CAST(COUNT(*) FILTER (WHERE seats > 0) AS BIGINT) AS n_seated,
       CAST(COUNT(DISTINCT year) AS BIGINT) AS n_apportionments
FROM unit_seats
GROUP BY 1, 2
