SELECT author, count(*) AS n_papers, sum(n_citation)::BIGINT AS total_citations,
    count(*) FILTER (WHERE n_citation >= place) AS h_index, min(year) AS first_year, max(year) AS last_year,
    any_value(n_names) - 1 AS n_coauthors
FROM (SELECT *, row_number() OVER (PARTITION BY author ORDER BY n_citation DESC) AS place FROM bylines)
JOIN (
    SELECT a.author, count(DISTINCT b.author) AS n_names
    FROM bylines a JOIN bylines b USING (id) GROUP BY a.author) USING (author)
GROUP BY author
