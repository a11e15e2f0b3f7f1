SELECT id, fos, year, n_citation,
    n_citation / nullif(avg(n_citation) OVER cohort, 0) AS relative_citations,
    (rank() OVER (cohort ORDER BY n_citation) - 1) / count(*) OVER cohort AS share_below
FROM catalog_paper_fields
WINDOW cohort AS (PARTITION BY fos, year)
