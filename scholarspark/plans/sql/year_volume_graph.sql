SELECT year AS src, year AS dst, count(*) AS relationship, count(DISTINCT id) AS n_papers
FROM flat_rows
GROUP BY year
