WITH t AS (SELECT DISTINCT id, author, keyword, title, year, n_citation FROM flat_rows)
SELECT a.author AS src, b.author AS dst, a.keyword AS relationship, a.title, a.year, a.n_citation,
    count(DISTINCT a.id) AS n_papers, count(*) AS multiplicity
FROM t a JOIN t b ON a.id = b.id AND a.author <> b.author
GROUP BY ALL
