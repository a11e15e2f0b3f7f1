SELECT id, author, year, n_citation
FROM (SELECT DISTINCT id, author FROM flat_rows)
JOIN (SELECT id, min(year) AS year, max(n_citation) AS n_citation FROM records GROUP BY id) USING (id)
