-- Raw commune code texts of the labour and crime sources and their normal form.
WITH raw AS (
    SELECT 'labour' AS source, geo AS raw_code FROM labour_cube WHERE geo_object = 'COM'
    UNION ALL
    SELECT 'crime' AS source, codgeo_2025 AS raw_code FROM crime_facts
), g AS (
    SELECT source, raw_code, count(*) AS n_rows,
           regexp_replace(raw_code, '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS s
    FROM raw WHERE raw_code IS NOT NULL GROUP BY source, raw_code
)
SELECT source, raw_code, lpad(s, greatest(length(s), 5)::INT, '0') AS code_geo,
       lpad(s, greatest(length(s), 5)::INT, '0') <> raw_code AS changed, n_rows
FROM g
