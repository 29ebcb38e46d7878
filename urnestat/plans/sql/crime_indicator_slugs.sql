-- Every indicator label, its column slug and whether two labels share it.
WITH g AS (
    SELECT indicateur, regexp_replace(regexp_replace(regexp_replace(lower(regexp_replace(indicateur, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '[^a-z0-9_]', '_', 'g'), '_+', '_', 'g'), '^_|_$', '', 'g') AS indicator_slug, count(*) AS n_rows
    FROM crime_facts GROUP BY indicateur
)
SELECT indicateur, indicator_slug,
       count(*) OVER (PARTITION BY indicator_slug) > 1 AS collides, n_rows
FROM g
