-- Offences and rate per commune, year and indicator, with the indicator's slug.
WITH area AS (
    SELECT * FROM crime_facts WHERE starts_with(codgeo_2025, '59') AND annee IN (2016, 2022)
), measured AS (
    SELECT * FROM area WHERE nombre IS NOT NULL OR taux_pour_mille IS NOT NULL
), kept AS (
    SELECT *, lpad(c, greatest(length(c), 5)::INT, '0') AS code_geo
    FROM (SELECT *, regexp_replace(codgeo_2025, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS c FROM measured)
    WHERE NOT EXISTS (SELECT 1 FROM measured WHERE est_diffuse IS NOT NULL)
       OR lower(est_diffuse) = 'diff'
), g AS (
    SELECT code_geo, annee::INT AS annee, indicateur,
           coalesce(sum(nombre), 0)::DOUBLE AS nb_faits, median(insee_pop)::DOUBLE AS pop
    FROM kept GROUP BY ALL
)
SELECT code_geo, annee, indicateur, regexp_replace(regexp_replace(regexp_replace(lower(regexp_replace(indicateur, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '[^a-z0-9_]', '_', 'g'), '_+', '_', 'g'), '^_|_$', '', 'g') AS indicator_slug, nb_faits, pop,
       round_even(nb_faits / nullif(pop, 0) * 1000 * 100, 0) / 100 AS taux
FROM g
