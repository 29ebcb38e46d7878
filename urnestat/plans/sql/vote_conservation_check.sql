-- Commune-years whose named candidates' votes differ from the valid votes.
WITH lines AS (
    SELECT DISTINCT * EXCLUDE (row_idx) FROM ballot_sheets
), keyed AS (
    SELECT *,
           regexp_replace(code_departement, '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS d,
           ltrim(regexp_replace(code_commune, '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g'), '0') AS c,
           coalesce(list_sum(list_transform(list_filter(candidats, lambda x: x.nom IS NOT NULL),
                                            lambda x: coalesce(x.voix, 0))), 0) AS line_voix
    FROM lines
), g AS (
    SELECT annee,
           lpad(d, greatest(length(d), 2)::INT, '0') || lpad(c, greatest(length(c), 3)::INT, '0') AS code_geo,
           sum(exprimes)::BIGINT AS exprimes, sum(line_voix)::BIGINT AS voix_total
    FROM keyed GROUP BY ALL
)
SELECT annee, code_geo, exprimes, voix_total, exprimes - voix_total AS diff
FROM g WHERE exprimes IS DISTINCT FROM voix_total
