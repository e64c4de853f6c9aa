-- A CSV round trip gives back the population panel exactly, repeated rows included.
SELECT polity, name, year, population FROM unit_population
