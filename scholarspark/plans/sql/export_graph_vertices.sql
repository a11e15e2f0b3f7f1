WITH t AS (
    SELECT 'keyword_field' AS graph, id, keyword AS node, author, title, year, n_citation FROM catalog_flat
    UNION BY NAME
    SELECT 'author_field' AS graph, id, author AS node FROM catalog_flat
    UNION BY NAME
    SELECT 'author_keyword' AS graph, id, author AS node, title, year, n_citation FROM flat_rows
    UNION BY NAME
    SELECT 'keyword_publisher' AS graph, id, keyword AS node FROM catalog_flat WHERE fos = 'Computer Science')
SELECT DISTINCT graph, node AS id, author, title, year, n_citation
FROM t SEMI JOIN (SELECT graph, id FROM t GROUP BY ALL HAVING count(DISTINCT node) > 1) USING (graph, id)
