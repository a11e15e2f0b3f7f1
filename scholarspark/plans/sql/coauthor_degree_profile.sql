SELECT degree, count(*) AS n_authors, (sum(count(*)) OVER (ORDER BY degree DESC))::BIGINT AS n_at_least,
    avg(2 * n_triangles / nullif(degree * (degree - 1), 0)) AS mean_clustering
FROM author_triangles
GROUP BY degree
