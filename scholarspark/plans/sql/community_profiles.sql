WITH written AS (SELECT label, author, id, fos FROM catalog_flat JOIN author_labels USING (author))
SELECT label, n_authors, n_papers, top_fos, top_fos_papers
FROM (SELECT label, count(DISTINCT author) AS n_authors, count(DISTINCT id) AS n_papers FROM written GROUP BY ALL)
JOIN (SELECT label, fos AS top_fos, count(DISTINCT id) AS top_fos_papers FROM written GROUP BY ALL) USING (label)
QUALIFY row_number() OVER (PARTITION BY label ORDER BY top_fos_papers DESC, top_fos) = 1
