-- Change of bloc shares and winner between 2017 and 2022 per commune.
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
), top5 AS (
    SELECT code_geo, annee,
           max(CASE WHEN rang = 1 THEN nom_key END) AS nom1, max(CASE WHEN rang = 1 THEN voix END) AS voix1, max(CASE WHEN rang = 1 THEN bloc END) AS bloc_cand1,
           max(CASE WHEN rang = 2 THEN nom_key END) AS nom2, max(CASE WHEN rang = 2 THEN voix END) AS voix2, max(CASE WHEN rang = 2 THEN bloc END) AS bloc_cand2,
           max(CASE WHEN rang = 3 THEN nom_key END) AS nom3, max(CASE WHEN rang = 3 THEN voix END) AS voix3, max(CASE WHEN rang = 3 THEN bloc END) AS bloc_cand3,
           max(CASE WHEN rang = 4 THEN nom_key END) AS nom4, max(CASE WHEN rang = 4 THEN voix END) AS voix4, max(CASE WHEN rang = 4 THEN bloc END) AS bloc_cand4,
           max(CASE WHEN rang = 5 THEN nom_key END) AS nom5, max(CASE WHEN rang = 5 THEN voix END) AS voix5, max(CASE WHEN rang = 5 THEN bloc END) AS bloc_cand5,
           sum(CASE WHEN bloc = 'CENTRE' THEN voix END) AS v_centre, sum(CASE WHEN bloc = 'DIVERS' THEN voix END) AS v_divers,
           sum(CASE WHEN bloc = 'DROITE' THEN voix END) AS v_droite, sum(CASE WHEN bloc = 'GAUCHE' THEN voix END) AS v_gauche
    FROM ranked GROUP BY code_geo, annee
), shares AS (
    SELECT t.*, p.* EXCLUDE (code_geo, annee),
           round_even((coalesce(v_centre, 0))::DOUBLE / nullif(t.exprimes, 0) * 100 * 100, 0) / 100 AS pct_CENTRE,
           round_even((coalesce(v_divers, 0))::DOUBLE / nullif(t.exprimes, 0) * 100 * 100, 0) / 100 AS pct_DIVERS,
           round_even((coalesce(v_droite, 0))::DOUBLE / nullif(t.exprimes, 0) * 100 * 100, 0) / 100 AS pct_DROITE,
           round_even((coalesce(v_gauche, 0))::DOUBLE / nullif(t.exprimes, 0) * 100 * 100, 0) / 100 AS pct_GAUCHE
    FROM totals t LEFT JOIN top5 p USING (code_geo, annee)
), features AS (
    SELECT code_geo, code_commune, libelle_commune, annee::INT AS annee, inscrits, abstentions, votants, exprimes,
           round_even((abstentions)::DOUBLE / nullif(inscrits, 0) * 100 * 100, 0) / 100 AS pct_abstention,
           nom1 AS nom_cand1, nom2 AS nom_cand2, nom3 AS nom_cand3, nom4 AS nom_cand4, nom5 AS nom_cand5,
           round_even((voix1)::DOUBLE / nullif(exprimes, 0) * 100 * 100, 0) / 100 AS pct_cand1,
           round_even((voix2)::DOUBLE / nullif(exprimes, 0) * 100 * 100, 0) / 100 AS pct_cand2,
           round_even((voix3)::DOUBLE / nullif(exprimes, 0) * 100 * 100, 0) / 100 AS pct_cand3,
           round_even((voix4)::DOUBLE / nullif(exprimes, 0) * 100 * 100, 0) / 100 AS pct_cand4,
           round_even((voix5)::DOUBLE / nullif(exprimes, 0) * 100 * 100, 0) / 100 AS pct_cand5,
           bloc_cand1, bloc_cand2, bloc_cand3, bloc_cand4, bloc_cand5,
           pct_CENTRE, pct_DIVERS, pct_DROITE, pct_GAUCHE,
           CASE WHEN coalesce(pct_CENTRE, 0) >= greatest(coalesce(pct_CENTRE, 0), coalesce(pct_DIVERS, 0), coalesce(pct_DROITE, 0), coalesce(pct_GAUCHE, 0)) THEN 'CENTRE'
                WHEN coalesce(pct_DIVERS, 0) >= greatest(coalesce(pct_DIVERS, 0), coalesce(pct_DROITE, 0), coalesce(pct_GAUCHE, 0)) THEN 'DIVERS'
                WHEN coalesce(pct_DROITE, 0) >= coalesce(pct_GAUCHE, 0) THEN 'DROITE'
                ELSE 'GAUCHE' END AS bloc_vainqueur
    FROM shares
)
SELECT a.code_geo, b.pct_CENTRE - a.pct_CENTRE AS d_centre, b.pct_DIVERS - a.pct_DIVERS AS d_divers,
       b.pct_DROITE - a.pct_DROITE AS d_droite, b.pct_GAUCHE - a.pct_GAUCHE AS d_gauche,
       a.bloc_vainqueur AS winner_2017, b.bloc_vainqueur AS winner_2022,
       a.bloc_vainqueur IS DISTINCT FROM b.bloc_vainqueur AS changed
FROM features a JOIN features b ON a.code_geo = b.code_geo AND a.annee = 2017 AND b.annee = 2022
