WITH t AS (SELECT fos, year, count(DISTINCT id) AS n_papers FROM catalog_flat GROUP BY ALL)
SELECT t.fos, t.year, t.n_papers, coalesce(p.n_papers, 0) AS previous_papers,
    t.n_papers / p.n_papers - 1 AS growth, t.n_papers / y.n_papers AS year_share,
    (sum(t.n_papers) OVER (PARTITION BY t.fos ORDER BY t.year))::BIGINT AS cumulative_papers
FROM t
JOIN (SELECT year, count(DISTINCT id) AS n_papers FROM catalog_records GROUP BY year) y ON y.year = t.year
LEFT JOIN t p ON p.fos = t.fos AND p.year = t.year - 1
