SELECT id, update_id, title, keywords, n_citation, venue, year FROM latest_updates WHERE NOT withdrawn
UNION ALL
SELECT id, NULL, title, keywords, n_citation, venue, year
FROM (SELECT DISTINCT * FROM catalog_papers WHERE id IS NOT NULL) ANTI JOIN latest_updates USING (id)
