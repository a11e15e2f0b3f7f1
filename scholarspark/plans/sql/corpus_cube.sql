SELECT
    concat_ws(',', CASE WHEN grouping(year) = 0 THEN 'year' END, CASE WHEN grouping(fos) = 0 THEN 'fos' END,
        CASE WHEN grouping(lang) = 0 THEN 'lang' END) AS grouped_by,
    year, fos, lang, count(DISTINCT id) AS n_papers, count(DISTINCT author) AS n_authors, count(*) AS n_rows
FROM flat_rows
GROUP BY CUBE (year, fos, lang)
HAVING count(*) > 0
