WITH t AS (SELECT DISTINCT * FROM (SELECT id, unnest(fos) AS fos FROM catalog_papers) WHERE fos IS NOT NULL)
SELECT a.fos AS citing_fos, b.fos AS cited_fos, count(*) AS n_citations,
    count(*) / sum(count(*)) OVER (PARTITION BY a.fos) AS share
FROM citations c JOIN t a ON a.id = c.id JOIN t b ON b.id = c.ref
GROUP BY a.fos, b.fos
