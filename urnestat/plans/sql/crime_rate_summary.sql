-- Summary of the commune crime rate per year, with the communes at zero.
WITH area AS (
    SELECT * FROM crime_facts WHERE starts_with(codgeo_2025, '59') AND annee IN (2016, 2022)
), measured AS (
    SELECT * FROM area WHERE nombre IS NOT NULL OR taux_pour_mille IS NOT NULL
), kept AS (
    SELECT *, lpad(c, greatest(length(c), 5)::INT, '0') AS code_geo
    FROM (SELECT *, regexp_replace(codgeo_2025, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS c FROM measured)
    WHERE NOT EXISTS (SELECT 1 FROM measured WHERE est_diffuse IS NOT NULL)
       OR lower(est_diffuse) = 'diff'
), totals AS (
    SELECT code_geo, annee::INT AS annee,
           coalesce(sum(nombre), 0)::DOUBLE AS nb_faits_total,
           median(insee_pop)::DOUBLE AS population_insee,
           count(DISTINCT indicateur) AS nb_indicateurs
    FROM kept GROUP BY ALL
), rated AS (
    SELECT *, round_even(nb_faits_total / nullif(population_insee, 0) * 1000 * 100, 0) / 100 AS taux_delinquance
    FROM totals
)
SELECT annee, count(*) FILTER (WHERE taux_delinquance = 0) AS n_zero, count(taux_delinquance) AS n,
       min(taux_delinquance) AS min, max(taux_delinquance) AS max, median(taux_delinquance) AS median,
       avg(taux_delinquance) AS mean, sum(taux_delinquance) AS total
FROM rated GROUP BY annee
