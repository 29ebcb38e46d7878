-- Commune totals over the current station results.
WITH msgs AS (
    SELECT DISTINCT * FROM station_feed
), keyed AS (
    SELECT *, lpad(d, greatest(length(d), 2)::INT, '0') || lpad(c, greatest(length(c), 3)::INT, '0') AS code_geo,
           coalesce(list_sum(list_filter(voix, lambda v: v IS NOT NULL)), 0)::BIGINT AS voix_total
    FROM (SELECT *, regexp_replace(code_departement, '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS d,
                 ltrim(regexp_replace(code_commune, '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g'), '0') AS c FROM msgs)
), counted AS (
    SELECT code_geo, code_bvote, count(DISTINCT report_id) AS n_messages FROM keyed GROUP BY ALL
), current AS (
    SELECT k.code_geo, k.code_bvote, k.revision, k.reported_at, k.report_id, k.inscrits, k.votants,
           k.exprimes, k.voix_total, c.n_messages
    FROM (SELECT *, row_number() OVER (PARTITION BY code_geo, code_bvote
                                       ORDER BY revision DESC, reported_at DESC, report_id DESC) AS rn
          FROM keyed) k
    JOIN counted c USING (code_geo, code_bvote)
    WHERE k.rn = 1
)
SELECT code_geo, count(*) AS n_stations, sum(inscrits)::BIGINT AS inscrits, sum(votants)::BIGINT AS votants,
       sum(exprimes)::BIGINT AS exprimes,
       round_even(sum(votants)::DOUBLE / nullif(sum(inscrits), 0) * 100 * 100, 0) / 100 AS pct_votants
FROM current GROUP BY code_geo
