WITH years AS (SELECT id, min(year) AS year FROM catalog_papers WHERE year BETWEEN 1901 AND 2050 GROUP BY id),
ages AS (
    SELECT c.id, citing.year - cited.year AS age
    FROM citations c JOIN years citing ON citing.id = c.id JOIN years cited ON cited.id = c.ref)
SELECT fos, count(*) AS n_citations, median(age)::DOUBLE AS median_age, avg((age < 5)::INTEGER) AS recent_share
FROM ages JOIN (SELECT DISTINCT id, unnest(fos) AS fos FROM catalog_papers) USING (id)
WHERE age >= 0 AND fos IS NOT NULL
GROUP BY fos
