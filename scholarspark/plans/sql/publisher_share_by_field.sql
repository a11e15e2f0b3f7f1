SELECT *, sum(share * share) OVER (PARTITION BY fos) AS concentration
FROM (
    SELECT *, n_papers / sum(n_papers) OVER (PARTITION BY fos) AS share
    FROM (SELECT fos, publisher, count(DISTINCT id) AS n_papers FROM catalog_flat GROUP BY ALL))
