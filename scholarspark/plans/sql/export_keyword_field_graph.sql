WITH t AS (SELECT DISTINCT id, keyword, fos, author, title, year, n_citation FROM catalog_flat)
SELECT a.keyword AS src, b.keyword AS dst, a.fos AS relationship, a.author, a.title, a.year, a.n_citation,
    count(DISTINCT a.id) AS n_papers, count(*) AS multiplicity
FROM t a JOIN t b ON a.id = b.id AND a.keyword <> b.keyword
GROUP BY ALL
