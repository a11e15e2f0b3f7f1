SELECT year, fos, count(DISTINCT id) AS n_papers, count(*) AS n_rows
FROM catalog_flat
WHERE fos = 'Computer Science'
GROUP BY year, fos
