WITH titled AS (
    SELECT source, id, year, regexp_replace(lower(title), '[^\p{L}\p{Nd}]', '', 'g') AS title,
        unnest([a.name FOR a IN authors]) AS author
    FROM (
        SELECT 'catalog' AS source, id, year, title, authors FROM catalog_papers
        UNION ALL
        SELECT 'harvest', id, year, title, authors FROM harvest_papers)),
matched AS (
    SELECT c.id AS catalog_id, h.id AS harvest_id, 'doi' AS way
    FROM catalog_papers c JOIN harvest_papers h ON lower(c.doi) = lower(h.doi) AND c.doi <> ''
    UNION ALL
    SELECT c.id, h.id, 'title'
    FROM titled c JOIN titled h USING (year, title, author)
    WHERE c.source = 'catalog' AND h.source = 'harvest' AND title <> '' AND author <> '')
SELECT catalog_id, harvest_id, bool_or(way = 'doi') AS by_doi, bool_or(way = 'title') AS by_title
FROM matched
WHERE catalog_id IS NOT NULL AND harvest_id IS NOT NULL
GROUP BY ALL
