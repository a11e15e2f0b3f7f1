SELECT 'catalog' AS source, * REPLACE (
    [a.name FOR a IN authors IF a.name IS NOT NULL] AS authors,
    [f FOR f IN fos IF f IS NOT NULL] AS fos,
    [k FOR k IN keywords IF k IS NOT NULL] AS keywords)
FROM (SELECT DISTINCT * FROM catalog_papers) AS raw
WHERE id IS NOT NULL AND title IS NOT NULL AND lang IS NOT NULL AND n_citation IS NOT NULL
  AND year IS NOT NULL AND venue IS NOT NULL AND publisher IS NOT NULL AND refs IS NOT NULL
  AND list_count([a.name FOR a IN raw.authors]) > 0
  AND list_count(raw.keywords) > 0 AND list_count(raw.fos) > 0
