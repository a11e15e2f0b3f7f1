SELECT source, id, sum(copies)::BIGINT AS n_rows, count(*) AS n_kept, sum(copies - 1)::BIGINT AS n_removed
FROM (
    SELECT 'catalog' AS source, id, copies FROM (SELECT *, count(*) AS copies FROM catalog_papers GROUP BY ALL)
    UNION ALL
    SELECT 'harvest', id, copies FROM (SELECT *, count(*) AS copies FROM harvest_papers GROUP BY ALL))
GROUP BY source, id
HAVING sum(copies) > 1
