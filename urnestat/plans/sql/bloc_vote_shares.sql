-- Votes and share of valid votes per commune, election and each of the four blocs.
WITH lines AS (
    SELECT DISTINCT * EXCLUDE (row_idx) FROM ballot_sheets
    WHERE annee IN (2017, 2022) AND regexp_replace(code_departement, '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') = '59'
), keyed AS (
    SELECT *, lpad(d, greatest(length(d), 2)::INT, '0') || lpad(c, greatest(length(c), 3)::INT, '0') AS code_geo,
           lpad(cc, greatest(length(cc), 5)::INT, '0') AS code5
    FROM (SELECT *, regexp_replace(code_departement, '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS d,
                 ltrim(regexp_replace(code_commune, '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g'), '0') AS c,
                 regexp_replace(code_commune, '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS cc
          FROM lines)
), totals AS (
    SELECT code_geo, annee, sum(inscrits)::BIGINT AS inscrits, sum(abstentions)::BIGINT AS abstentions,
           sum(votants)::BIGINT AS votants, sum(exprimes)::BIGINT AS exprimes,
           min(code5) AS code_commune, min(libelle_commune) AS libelle_commune
    FROM keyed GROUP BY code_geo, annee
), lookup AS (
    SELECT k AS nom_key, min(parti) AS parti
    FROM (SELECT regexp_replace(upper(regexp_replace(strip_accents(nom), '[^\x00-\x7F]', '', 'g')), '^[\t\n\x0b\x0c\r\x1c-\x1f ]+|[\t\n\x0b\x0c\r\x1c-\x1f ]+$', '', 'g') AS k, parti FROM candidate_parties)
    WHERE k IS NOT NULL GROUP BY k
), lk AS (
    SELECT l.nom_key, l.parti, coalesce(b.bloc, 'DIVERS') AS bloc
    FROM lookup l LEFT JOIN (SELECT parti, min(bloc) AS bloc FROM party_blocs GROUP BY parti) b USING (parti)
), items AS (
    SELECT code_geo, annee, regexp_replace(upper(regexp_replace(strip_accents(c.nom), '[^\x00-\x7F]', '', 'g')), '^[\t\n\x0b\x0c\r\x1c-\x1f ]+|[\t\n\x0b\x0c\r\x1c-\x1f ]+$', '', 'g') AS nom_key, coalesce(c.voix, 0) AS voix
    FROM (SELECT code_geo, annee, unnest(candidats) AS c FROM keyed)
    WHERE c.nom IS NOT NULL
), votes AS (
    SELECT i.code_geo, i.annee, i.nom_key, sum(i.voix)::BIGINT AS voix, coalesce(lk.bloc, 'DIVERS') AS bloc
    FROM items i LEFT JOIN lk USING (nom_key) GROUP BY i.code_geo, i.annee, i.nom_key, lk.bloc
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY code_geo, annee ORDER BY voix DESC, nom_key) AS rang FROM votes
)
, blocs AS (SELECT unnest(['CENTRE', 'DIVERS', 'DROITE', 'GAUCHE']) AS bloc)
, grid AS (SELECT t.code_geo, t.annee, t.exprimes, b.bloc FROM totals t, blocs b)
SELECT g.code_geo, g.annee::INT AS annee, g.bloc, coalesce(sum(v.voix), 0)::BIGINT AS voix,
       round_even((coalesce(sum(v.voix), 0))::DOUBLE / nullif(g.exprimes, 0) * 100 * 100, 0) / 100 AS pct
FROM grid g LEFT JOIN votes v ON v.code_geo = g.code_geo AND v.annee = g.annee AND v.bloc = g.bloc
GROUP BY g.code_geo, g.annee, g.bloc, g.exprimes
