SELECT count(*) AS n_edges, count(DISTINCT (src, dst)) AS n_pairs
FROM author_field_links
WHERE relationship = 'Economics'
