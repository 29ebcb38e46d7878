-- 2022 polling stations rolled up to constituency x commune x candidate, rates recomputed.
WITH lines AS (
    SELECT *, row_number() OVER () AS line_id
    FROM (SELECT DISTINCT * EXCLUDE (row_idx) FROM ballot_sheets
          WHERE annee = 2022 AND sheet = 'Tour1'
            AND regexp_replace(code_departement, '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') = '59')
), keyed AS (
    SELECT * EXCLUDE (code_departement, code_commune), '59' AS code_departement,
           lpad(cc, greatest(length(cc), 5)::INT, '0') AS code_commune,
           '59' || lpad(ltrim(lpad(cc, greatest(length(cc), 5)::INT, '0'), '0'),
                        greatest(length(ltrim(lpad(cc, greatest(length(cc), 5)::INT, '0'), '0')), 3)::INT, '0') AS code_geo
    FROM (SELECT *, regexp_replace(code_commune, '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS cc FROM lines)
), items AS (
    SELECT line_id, code_departement, libelle_departement, code_circonscription, libelle_circonscription,
           code_commune, libelle_commune, code_geo, inscrits, abstentions, votants, blancs, nuls, exprimes,
           c.nom AS nom, c.prenom AS prenom, c.sexe AS sexe, c.numero_panneau AS numero_panneau, c.voix AS voix
    FROM (SELECT *, unnest(candidats) AS c FROM keyed) WHERE c.nom IS NOT NULL
), per_line AS (
    SELECT code_departement, libelle_departement, code_circonscription, libelle_circonscription,
           code_commune, libelle_commune, nom, prenom, sexe, numero_panneau, line_id,
           any_value(code_geo) AS code_geo, any_value(inscrits) AS inscrits, any_value(abstentions) AS abstentions,
           any_value(votants) AS votants, any_value(blancs) AS blancs, any_value(nuls) AS nuls,
           any_value(exprimes) AS exprimes, sum(voix) AS voix
    FROM items GROUP BY ALL
), g AS (
    SELECT code_departement, libelle_departement, code_circonscription, libelle_circonscription,
           code_commune, libelle_commune, any_value(code_geo) AS code_geo, nom, prenom, sexe,
           numero_panneau::INT AS numero_panneau,
           coalesce(sum(inscrits), 0)::BIGINT AS inscrits, coalesce(sum(abstentions), 0)::BIGINT AS abstentions,
           coalesce(sum(votants), 0)::BIGINT AS votants, coalesce(sum(blancs), 0)::BIGINT AS blancs, coalesce(sum(nuls), 0)::BIGINT AS nuls,
           coalesce(sum(exprimes), 0)::BIGINT AS exprimes, coalesce(sum(voix), 0)::BIGINT AS voix
    FROM per_line
    GROUP BY code_departement, libelle_departement, code_circonscription, libelle_circonscription,
             code_commune, libelle_commune, nom, prenom, sexe, numero_panneau
)
SELECT *, round_even((abstentions)::DOUBLE / nullif(inscrits, 0) * 100 * 100, 0) / 100 AS pct_abstention, round_even((votants)::DOUBLE / nullif(inscrits, 0) * 100 * 100, 0) / 100 AS pct_votants,
       round_even((blancs)::DOUBLE / nullif(inscrits, 0) * 100 * 100, 0) / 100 AS pct_blancs_ins, round_even((blancs)::DOUBLE / nullif(votants, 0) * 100 * 100, 0) / 100 AS pct_blancs_vot,
       round_even((nuls)::DOUBLE / nullif(inscrits, 0) * 100 * 100, 0) / 100 AS pct_nuls_ins, round_even((nuls)::DOUBLE / nullif(votants, 0) * 100 * 100, 0) / 100 AS pct_nuls_vot,
       round_even((exprimes)::DOUBLE / nullif(inscrits, 0) * 100 * 100, 0) / 100 AS pct_exprimes_ins, round_even((exprimes)::DOUBLE / nullif(votants, 0) * 100 * 100, 0) / 100 AS pct_exprimes_vot,
       round_even((voix)::DOUBLE / nullif(inscrits, 0) * 100 * 100, 0) / 100 AS pct_voix_ins, round_even((voix)::DOUBLE / nullif(exprimes, 0) * 100 * 100, 0) / 100 AS pct_voix_exp,
       2022 AS annee, 1 AS tour
FROM g
