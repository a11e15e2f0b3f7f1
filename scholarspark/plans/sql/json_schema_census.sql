WITH texts AS (
    SELECT *, CASE WHEN json_valid(json_text) THEN json_type(json_text) = 'OBJECT' ELSE false END AS readable
    FROM (
        SELECT 'catalog' AS source, line_id, json_text FROM catalog_lines
        UNION ALL
        SELECT 'harvest', line_id, json_text FROM harvest_lines)
    WHERE NOT regexp_full_match(json_text, '[ \t]*')),
found AS (
    SELECT source, line_id, regexp_replace(replace(node.fullkey[3:], '"', ''), '\[\d+\]', '[]', 'g') AS path,
        CASE WHEN node.type = 'VARCHAR' THEN 'string'
             WHEN node.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
             ELSE lower(node.type) END AS json_type
    FROM texts, json_tree(CASE WHEN readable THEN json_text ELSE '{}' END) AS node
    WHERE node.fullkey <> '$'
    UNION ALL
    SELECT source, line_id, '', 'unreadable' FROM texts WHERE NOT readable)
SELECT source, path, json_type, count(DISTINCT line_id) AS n_lines FROM found GROUP BY ALL
