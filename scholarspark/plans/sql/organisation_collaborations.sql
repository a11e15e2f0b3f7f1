WITH t AS (
    SELECT *, count(*) OVER (PARTITION BY org) AS n
    FROM (
        SELECT id, unnest([a.org FOR a IN authors]) AS org FROM catalog_papers
        UNION
        SELECT id, unnest([a.org FOR a IN authors]) FROM harvest_papers)
    WHERE id IS NOT NULL AND org <> '')
SELECT a.org AS org_a, b.org AS org_b, count(*) AS n_papers, count(*) / (a.n + b.n - count(*)) AS jaccard
FROM t a JOIN t b ON a.id = b.id AND a.org < b.org
GROUP BY a.org, b.org, a.n, b.n
HAVING count(*) >= 2
