SELECT venue, count(*) AS n_papers, any_value(n_names) AS n_authors, sum(cited)::BIGINT AS total_citations,
    median(cited::DOUBLE) AS median_citations, count(*) FILTER (WHERE cited >= place) AS h_index
FROM (
    SELECT venue, max(n_citation) AS cited,
        row_number() OVER (PARTITION BY venue ORDER BY max(n_citation) DESC) AS place
    FROM records GROUP BY venue, id)
JOIN (SELECT venue, count(DISTINCT author) AS n_names FROM flat_rows GROUP BY venue) USING (venue)
GROUP BY venue
