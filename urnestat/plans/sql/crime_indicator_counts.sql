-- Frequency and share of each indicator among department rows of the two years.
WITH area AS (
    SELECT * FROM crime_facts
    WHERE starts_with(codgeo_2025, '59') AND annee IN (2016, 2022) AND indicateur IS NOT NULL
)
SELECT indicateur, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share
FROM area GROUP BY indicateur
