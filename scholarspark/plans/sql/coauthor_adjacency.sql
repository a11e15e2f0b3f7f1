WITH t AS (SELECT DISTINCT id, author FROM catalog_flat WHERE fos = 'Computer Science')
SELECT a.author, list(b.author ORDER BY b.author) AS links, count(*) AS out_degree
FROM t a JOIN t b ON a.id = b.id AND a.author <> b.author
GROUP BY a.author
