WITH edges AS (SELECT src, dst, relationship, count(*) AS multiplicity FROM author_field_links GROUP BY ALL)
SELECT a.relationship AS relationship_a, b.relationship AS relationship_b, count(*) AS n_pairs,
    sum(a.multiplicity + CASE WHEN a.relationship < b.relationship THEN b.multiplicity ELSE 0 END)::BIGINT AS n_edges
FROM edges a JOIN edges b USING (src, dst)
WHERE a.relationship <= b.relationship
GROUP BY ALL
