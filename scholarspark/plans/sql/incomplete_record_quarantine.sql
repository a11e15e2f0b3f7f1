SELECT source,
    concat_ws(',',
        CASE WHEN coalesce(list_count([a.name FOR a IN authors]), 0) = 0 THEN 'authors' END,
        CASE WHEN source = 'catalog' AND coalesce(list_count(fos), 0) = 0 THEN 'fos' END,
        CASE WHEN id IS NULL THEN 'id' END,
        CASE WHEN coalesce(list_count(keywords), 0) = 0 THEN 'keywords' END,
        CASE WHEN lang IS NULL THEN 'lang' END,
        CASE WHEN n_citation IS NULL THEN 'n_citation' END,
        CASE WHEN source = 'catalog' AND publisher IS NULL THEN 'publisher' END,
        CASE WHEN source = 'catalog' AND refs IS NULL THEN 'refs' END,
        CASE WHEN title IS NULL THEN 'title' END,
        CASE WHEN venue IS NULL THEN 'venue' END,
        CASE WHEN year IS NULL THEN 'year' END) AS missing,
    count(*) AS n_records
FROM (
    SELECT DISTINCT 'catalog' AS source, * FROM catalog_papers
    UNION ALL BY NAME
    SELECT 'harvest' AS source, * REPLACE (venue['raw'] AS venue) FROM (SELECT DISTINCT * FROM harvest_papers))
GROUP BY ALL
