-- National votes per folded candidate name and year, with the share of valid votes.
WITH lines AS (
    SELECT DISTINCT * EXCLUDE (row_idx) FROM ballot_sheets
), keyed AS (
    SELECT *, lpad(d, greatest(length(d), 2)::INT, '0') || lpad(c, greatest(length(c), 3)::INT, '0') AS code_geo
    FROM (SELECT *, regexp_replace(code_departement, '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS d,
                 ltrim(regexp_replace(code_commune, '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g'), '0') AS c FROM lines)
), year_valid AS (
    SELECT annee, sum(exprimes) AS year_exprimes FROM keyed GROUP BY annee
), items AS (
    SELECT annee, code_geo, regexp_replace(upper(regexp_replace(strip_accents(c.nom), '[^\x00-\x7F]', '', 'g')), '^[\t\n\x0b\x0c\r\x1c-\x1f ]+|[\t\n\x0b\x0c\r\x1c-\x1f ]+$', '', 'g') AS nom_key, coalesce(c.voix, 0) AS voix
    FROM (SELECT annee, code_geo, unnest(candidats) AS c FROM keyed) WHERE c.nom IS NOT NULL
), per_commune AS (
    SELECT annee, nom_key, code_geo, sum(voix) AS v FROM items GROUP BY ALL
), g AS (
    SELECT annee, nom_key, sum(v)::BIGINT AS voix, count(*) FILTER (WHERE v > 0) AS n_communes
    FROM per_commune GROUP BY ALL
), lookup AS (
    SELECT k AS nom_key, min(parti) AS parti
    FROM (SELECT regexp_replace(upper(regexp_replace(strip_accents(nom), '[^\x00-\x7F]', '', 'g')), '^[\t\n\x0b\x0c\r\x1c-\x1f ]+|[\t\n\x0b\x0c\r\x1c-\x1f ]+$', '', 'g') AS k, parti FROM candidate_parties) WHERE k IS NOT NULL GROUP BY k
), lk AS (
    SELECT l.nom_key, l.parti, coalesce(b.bloc, 'DIVERS') AS bloc
    FROM lookup l LEFT JOIN (SELECT parti, min(bloc) AS bloc FROM party_blocs GROUP BY parti) b USING (parti)
)
SELECT g.annee, g.nom_key, coalesce(lk.parti, 'DIVERS') AS parti, coalesce(lk.bloc, 'DIVERS') AS bloc,
       g.voix, g.n_communes, round_even((g.voix)::DOUBLE / nullif(y.year_exprimes, 0) * 100 * 100, 0) / 100 AS pct_exprimes
FROM g LEFT JOIN lk ON lk.nom_key = g.nom_key JOIN year_valid y ON y.annee = g.annee
