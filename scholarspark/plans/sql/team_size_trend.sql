SELECT year, count(*) AS n_papers, avg(n) AS mean_authors, median(n::DOUBLE) AS median_authors,
    max(n) AS max_authors, avg((n = 1)::INTEGER) AS solo_share
FROM (SELECT id, year, count(*) AS n FROM bylines GROUP BY ALL)
GROUP BY year
