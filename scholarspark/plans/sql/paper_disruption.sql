WITH years AS (SELECT id, min(year) AS year FROM catalog_papers WHERE id IS NOT NULL GROUP BY id),
contacts AS (
    SELECT ref AS id, id AS other, true AS cites_it FROM listed_ids
    UNION ALL
    SELECT own.id, others.id, false FROM listed_ids own JOIN listed_ids others USING (ref)),
later AS (
    SELECT c.id, bool_or(cites_it) AS cites_it, bool_or(NOT cites_it) AS cites_a_source
    FROM contacts c JOIN years own ON own.id = c.id JOIN years others ON others.id = c.other
    WHERE others.year > own.year
    GROUP BY c.id, c.other)
SELECT id, count(*) FILTER (cites_it AND NOT cites_a_source) AS n_alone,
    count(*) FILTER (cites_it AND cites_a_source) AS n_together,
    count(*) FILTER (NOT cites_it) AS n_bypassing,
    CASE WHEN id IN (SELECT id FROM listed_ids) THEN (n_alone - n_together) / nullif(count(cites_it), 0) END AS disruption
FROM years LEFT JOIN later USING (id)
GROUP BY id
