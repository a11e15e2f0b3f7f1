SELECT fos, (row_number() OVER (PARTITION BY fos ORDER BY n_papers DESC, author))::INTEGER AS "position",
    author, n_papers
FROM (SELECT fos, author, count(DISTINCT id) AS n_papers FROM catalog_flat GROUP BY ALL)
QUALIFY "position" <= 10
