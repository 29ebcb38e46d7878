-- Header row of every national census sheet and the number of rows below it.
WITH s AS (
    SELECT * FROM census_sheets WHERE sheet = 'Communes' AND annee IN (2011, 2016)
), j AS (
    SELECT *, array_to_string(list_filter(cells, lambda x: x IS NOT NULL), ' ') AS t FROM s
), h AS (
    SELECT source_file, sheet,
           min(CASE WHEN contains(t, 'Code région') OR contains(t, 'Code département')
                         OR contains(t, 'Nom de la commune') THEN row_idx END) AS m
    FROM j GROUP BY ALL
)
SELECT h.source_file, h.sheet, coalesce(h.m, 8)::INT AS header_row, h.m IS NOT NULL AS marker_found,
       count(*) FILTER (WHERE s.row_idx > coalesce(h.m, 8)) AS data_rows
FROM h JOIN s USING (source_file, sheet)
GROUP BY h.source_file, h.sheet, h.m
