SELECT DISTINCT id, ref FROM (SELECT id, unnest(refs) AS ref FROM catalog_papers) WHERE id <> ref
