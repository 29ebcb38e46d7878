-- Unemployed over labour force per commune and year (all occupations, ages 15-64).
WITH k AS (
    SELECT *, lpad(g, greatest(length(g), 5)::INT, '0') AS code_geo
    FROM (SELECT *, regexp_replace(geo, '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS g FROM labour_cube)
    WHERE geo_object = 'COM' AND pcs = '_T' AND age = 'Y15T64' AND time_period IN (2016, 2022)
), kept AS (SELECT * FROM k WHERE starts_with(code_geo, '59'))
SELECT u.code_geo, u.time_period::INT AS annee, u.obs_value AS nb_chomeurs, a.obs_value AS nb_actifs,
       round_even(u.obs_value / nullif(a.obs_value, 0) * 100 * 100, 0) / 100 AS taux_chomage
FROM kept u JOIN kept a ON u.code_geo = a.code_geo AND u.time_period = a.time_period
WHERE u.empsta_enq = '2' AND a.empsta_enq = '1T2'
