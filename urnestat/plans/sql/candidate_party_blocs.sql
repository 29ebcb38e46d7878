-- Every exact candidate spelling with its folded key, party and bloc.
WITH spellings AS (
    SELECT c.nom AS nom, count(*) AS n_blocks
    FROM (SELECT unnest(candidats) AS c FROM ballot_sheets) GROUP BY c.nom
), lookup AS (
    SELECT k AS nom_key, min(parti) AS parti
    FROM (SELECT regexp_replace(upper(regexp_replace(strip_accents(nom), '[^\x00-\x7F]', '', 'g')), '^[\t\n\x0b\x0c\r\x1c-\x1f ]+|[\t\n\x0b\x0c\r\x1c-\x1f ]+$', '', 'g') AS k, parti FROM candidate_parties)
    WHERE k IS NOT NULL GROUP BY k
)
SELECT s.nom, regexp_replace(upper(regexp_replace(strip_accents(s.nom), '[^\x00-\x7F]', '', 'g')), '^[\t\n\x0b\x0c\r\x1c-\x1f ]+|[\t\n\x0b\x0c\r\x1c-\x1f ]+$', '', 'g') AS nom_key, coalesce(l.parti, 'DIVERS') AS parti,
       coalesce(b.bloc, 'DIVERS') AS bloc, s.n_blocks
FROM spellings s
LEFT JOIN lookup l ON l.nom_key = regexp_replace(upper(regexp_replace(strip_accents(s.nom), '[^\x00-\x7F]', '', 'g')), '^[\t\n\x0b\x0c\r\x1c-\x1f ]+|[\t\n\x0b\x0c\r\x1c-\x1f ]+$', '', 'g')
LEFT JOIN (SELECT parti, min(bloc) AS bloc FROM party_blocs GROUP BY parti) b ON b.parti = l.parti
