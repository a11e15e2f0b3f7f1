SELECT id, fos, year, title, n_citation
FROM (SELECT DISTINCT id, fos FROM catalog_flat)
JOIN (
    SELECT id, min(year) AS year, min(title) AS title, max(n_citation) AS n_citation
    FROM catalog_records GROUP BY id) USING (id)
