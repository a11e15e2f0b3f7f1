WITH years AS (SELECT id, min(year) AS year FROM records WHERE year BETWEEN 1901 AND 2050 GROUP BY id),
active AS (SELECT DISTINCT author, years.year FROM bylines LEFT JOIN years USING (id)),
careers AS (SELECT author, min(year) AS first_year FROM active GROUP BY author),
cohorts AS (SELECT *, count(*) OVER (PARTITION BY first_year) AS n_started FROM careers)
SELECT first_year, year - first_year AS years_later, count(*) AS n_authors,
    count(*) / any_value(n_started) AS active_share
FROM active JOIN cohorts USING (author)
WHERE year IS NOT NULL OR first_year IS NULL
GROUP BY first_year, year
