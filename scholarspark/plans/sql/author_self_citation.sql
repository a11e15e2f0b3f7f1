WITH t AS (
    SELECT DISTINCT * FROM (SELECT id, unnest([a.name FOR a IN authors]) AS author FROM catalog_papers)
    WHERE author IS NOT NULL)
SELECT cited.author, count(*) AS n_citations, count(citing.id) AS n_self, count(citing.id) / count(*) AS self_share
FROM citations c
JOIN t cited ON cited.id = c.ref
LEFT JOIN t citing ON citing.id = c.id AND citing.author = cited.author
GROUP BY cited.author
