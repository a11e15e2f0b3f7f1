SELECT *, rank() OVER (ORDER BY n_papers DESC) AS rank
FROM (SELECT author, count(DISTINCT id) AS n_papers, count(*) AS n_rows FROM flat_rows GROUP BY author)
