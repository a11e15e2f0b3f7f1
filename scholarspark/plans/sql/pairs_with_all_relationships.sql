SELECT count(*) AS n_pairs
FROM (
    SELECT src, dst FROM author_field_links WHERE relationship = 'Economics'
    INTERSECT
    SELECT src, dst FROM author_field_links WHERE relationship = 'Marketing')
