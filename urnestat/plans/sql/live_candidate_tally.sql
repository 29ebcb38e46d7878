-- Votes, share and rank of every candidate per department over the current station results.
WITH keyed AS (
    SELECT *, lpad(d, greatest(length(d), 2)::INT, '0') AS dept,
           lpad(d, greatest(length(d), 2)::INT, '0') || lpad(c, greatest(length(c), 3)::INT, '0') AS code_geo
    FROM (SELECT *, regexp_replace(code_departement, '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS d,
                 ltrim(regexp_replace(code_commune, '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g'), '0') AS c FROM station_feed)
), feed AS (
    SELECT * FROM keyed
    QUALIFY row_number() OVER (PARTITION BY code_geo, code_bvote
                               ORDER BY revision DESC, reported_at DESC, report_id DESC) = 1
), valid AS (
    SELECT dept, sum(exprimes) AS exprimes FROM feed GROUP BY dept
), votes AS (
    SELECT dept, panel, sum(coalesce(voix[panel], 0))::BIGINT AS voix
    FROM (SELECT dept, voix, unnest(range(1, len(voix) + 1)) AS panel FROM feed) GROUP BY ALL
)
SELECT dept AS code_departement, panel::INT AS numero_panneau, voix,
       round_even(voix::DOUBLE / nullif(exprimes, 0) * 100 * 100, 0) / 100 AS pct_voix_exp,
       row_number() OVER (PARTITION BY dept ORDER BY voix DESC, panel)::INT AS rank
FROM votes JOIN valid USING (dept)
