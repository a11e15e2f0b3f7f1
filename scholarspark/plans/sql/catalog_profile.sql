SELECT 'fos' AS dimension, fos AS value, count(DISTINCT id) AS n_papers, count(*) AS n_rows
FROM catalog_flat GROUP BY fos
UNION ALL
SELECT 'keyword', keyword, count(DISTINCT id), count(*) FROM catalog_flat GROUP BY keyword
