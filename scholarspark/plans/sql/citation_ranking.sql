SELECT *, rank() OVER (ORDER BY n_citation DESC) AS rank
FROM (SELECT DISTINCT id, title, n_citation FROM records)
