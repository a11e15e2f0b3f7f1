SELECT fos, year,
    (row_number() OVER (PARTITION BY fos, year ORDER BY n_citation DESC, id))::INTEGER AS "position",
    id, title, n_citation
FROM catalog_paper_fields
QUALIFY "position" <= 3
