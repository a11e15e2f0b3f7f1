WITH t AS (SELECT DISTINCT id, keyword, publisher FROM catalog_flat WHERE fos = 'Computer Science')
SELECT a.keyword AS src, b.keyword AS dst, a.publisher AS relationship,
    count(DISTINCT a.id) AS n_papers, count(*) AS multiplicity
FROM t a JOIN t b ON a.id = b.id AND a.keyword <> b.keyword
GROUP BY ALL
