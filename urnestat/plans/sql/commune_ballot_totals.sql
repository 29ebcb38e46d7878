-- Registered, turnout, blank, spoilt and valid totals per commune and year.
WITH lines AS (
    SELECT DISTINCT * EXCLUDE (row_idx) FROM ballot_sheets
), keyed AS (
    SELECT *,
           regexp_replace(code_departement, '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS d,
           ltrim(regexp_replace(code_commune, '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g'), '0') AS c
    FROM lines
)
SELECT annee,
       lpad(d, greatest(length(d), 2)::INT, '0') || lpad(c, greatest(length(c), 3)::INT, '0') AS code_geo,
       count(*) AS n_lines,
       sum(inscrits)::BIGINT AS inscrits, sum(abstentions)::BIGINT AS abstentions,
       sum(votants)::BIGINT AS votants, sum(blancs)::BIGINT AS blancs, sum(nuls)::BIGINT AS nuls,
       sum(blancs_nuls)::BIGINT AS blancs_nuls, sum(exprimes)::BIGINT AS exprimes,
       round_even(sum(votants)::DOUBLE / nullif(sum(inscrits), 0) * 100 * 100, 0) / 100 AS pct_votants
FROM keyed
GROUP BY ALL
