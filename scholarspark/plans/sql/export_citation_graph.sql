SELECT id,
    (SELECT count(*) FROM citations c WHERE c.id = p.id) AS n_citing,
    (SELECT count(*) FROM citations c WHERE c.ref = p.id) AS n_cited_by,
    (SELECT count(*) FROM listed_ids l ANTI JOIN citations USING (id, ref) WHERE l.id = p.id) AS n_unresolved,
    n_reported
FROM (SELECT id, max(n_citation) AS n_reported FROM catalog_papers WHERE id IS NOT NULL GROUP BY id) p
