WITH catalogs AS (
    SELECT 'old' AS edition, * FROM catalog_papers
    UNION ALL BY NAME
    SELECT 'new' AS edition, * FROM catalog_papers ANTI JOIN latest_updates USING (id)
    UNION ALL BY NAME
    SELECT 'new' AS edition, * FROM latest_updates WHERE NOT withdrawn),
t AS (
    SELECT DISTINCT edition, id, author, unnest(fos) AS fos
    FROM (
        SELECT edition, id, fos, unnest([a.name FOR a IN authors]) AS author
        FROM catalogs
        WHERE title IS NOT NULL AND lang IS NOT NULL AND n_citation IS NOT NULL AND year IS NOT NULL
          AND venue IS NOT NULL AND publisher IS NOT NULL AND refs IS NOT NULL AND list_count(keywords) > 0))
SELECT a.author AS src, b.author AS dst, a.fos AS relationship,
    count(DISTINCT id) FILTER (WHERE edition = 'old') AS old_papers,
    count(DISTINCT id) FILTER (WHERE edition = 'new') AS new_papers
FROM t a JOIN t b USING (edition, id)
WHERE a.author <> b.author AND a.fos IS NOT NULL AND b.fos IS NOT NULL
GROUP BY ALL
HAVING old_papers <> new_papers
