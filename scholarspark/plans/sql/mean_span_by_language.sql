SELECT lang, avg(page_span) FILTER (WHERE copy_number = 1) AS avg_span, avg(page_span) AS avg_span_rows
FROM (SELECT lang, page_span, row_number() OVER (PARTITION BY lang, id, page_span) AS copy_number FROM flat_rows)
GROUP BY lang
