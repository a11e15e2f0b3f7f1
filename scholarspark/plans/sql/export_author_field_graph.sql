SELECT src, dst, relationship, count(DISTINCT id) AS n_papers, count(*) AS multiplicity
FROM author_field_links
GROUP BY ALL
