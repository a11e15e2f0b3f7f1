SELECT id, ref FROM listed_ids WHERE ref IN (SELECT id FROM catalog_papers)
