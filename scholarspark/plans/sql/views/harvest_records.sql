SELECT 'harvest' AS source, * REPLACE (
    [a.name FOR a IN authors IF a.name IS NOT NULL] AS authors,
    [k FOR k IN keywords IF k IS NOT NULL] AS keywords,
    venue['raw'] AS venue)
FROM (SELECT DISTINCT * FROM harvest_papers) AS raw
WHERE id IS NOT NULL AND title IS NOT NULL AND lang IS NOT NULL AND n_citation IS NOT NULL
  AND year IS NOT NULL AND raw.venue['raw'] IS NOT NULL
  AND list_count([a.name FOR a IN raw.authors]) > 0 AND list_count(raw.keywords) > 0
