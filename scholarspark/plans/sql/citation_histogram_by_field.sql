SELECT fos, n_citation, count(DISTINCT id) AS n_papers, count(*) AS n_rows
FROM flat_rows
GROUP BY fos, n_citation
