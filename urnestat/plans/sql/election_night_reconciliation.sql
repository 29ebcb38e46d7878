-- Final election-night result of every polling station against the official ballot sheets.
WITH keyed AS (
    SELECT *, lpad(d, greatest(length(d), 2)::INT, '0') AS dept,
           lpad(d, greatest(length(d), 2)::INT, '0') || lpad(c, greatest(length(c), 3)::INT, '0') AS code_geo
    FROM (SELECT *, regexp_replace(code_departement, '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS d,
                 ltrim(regexp_replace(code_commune, '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g'), '0') AS c FROM station_feed)
), feed AS (
    SELECT * FROM keyed
    QUALIFY row_number() OVER (PARTITION BY code_geo, code_bvote
                               ORDER BY revision DESC, reported_at DESC, report_id DESC) = 1
), official_lines AS (
    SELECT *, lpad(d, greatest(length(d), 2)::INT, '0') || lpad(c, greatest(length(c), 3)::INT, '0') AS code_geo
    FROM (SELECT *, regexp_replace(code_departement, '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS d,
                 ltrim(regexp_replace(code_commune, '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g'), '0') AS c
          FROM (SELECT DISTINCT * EXCLUDE (row_idx) FROM ballot_sheets WHERE annee = 2022))
), official AS (
    SELECT code_geo, code_bvote, sum(inscrits) AS inscrits, sum(votants) AS votants, sum(exprimes) AS exprimes
    FROM official_lines GROUP BY ALL
), official_panels AS (
    SELECT code_geo, code_bvote, b.numero_panneau AS panel, sum(coalesce(b.voix, 0)) AS voix
    FROM (SELECT code_geo, code_bvote, unnest(candidats) AS b FROM official_lines)
    WHERE b.numero_panneau IS NOT NULL GROUP BY ALL
), feed_panels AS (
    SELECT code_geo, code_bvote, panel, coalesce(voix[panel], 0) AS voix
    FROM (SELECT code_geo, code_bvote, voix, unnest(range(1, len(voix) + 1)) AS panel FROM feed)
), panels AS (
    SELECT code_geo, code_bvote, count(*) FILTER (coalesce(f.voix, 0) <> coalesce(o.voix, 0)) AS n_panels_differ
    FROM feed_panels f FULL JOIN official_panels o USING (code_geo, code_bvote, panel) GROUP BY ALL
), stations AS (
    SELECT code_geo, code_bvote, f.report_id IS NOT NULL AS in_feed, o.inscrits IS NOT NULL AS in_official,
           (f.inscrits - o.inscrits)::BIGINT AS d_inscrits, (f.votants - o.votants)::BIGINT AS d_votants,
           (f.exprimes - o.exprimes)::BIGINT AS d_exprimes
    FROM feed f FULL JOIN official o USING (code_geo, code_bvote)
)
SELECT code_geo, code_bvote,
       CASE WHEN NOT in_official THEN 'only_feed' WHEN NOT in_feed THEN 'only_official'
            WHEN d_inscrits = 0 AND d_votants = 0 AND d_exprimes = 0 AND coalesce(n_panels_differ, 0) = 0 THEN 'equal'
            ELSE 'different' END AS status,
       d_inscrits, d_votants, d_exprimes,
       CASE WHEN in_feed AND in_official THEN coalesce(n_panels_differ, 0) END AS n_panels_differ
FROM stations LEFT JOIN panels USING (code_geo, code_bvote)
