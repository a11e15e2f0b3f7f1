SELECT keyword, count(DISTINCT id) AS n_papers, count(*) AS n_rows
FROM flat_rows
WHERE source = 'harvest'
GROUP BY keyword
