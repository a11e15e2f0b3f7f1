SELECT fos, avg(page_span) FILTER (WHERE copy_number = 1) AS avg_span, avg(page_span) AS avg_span_rows
FROM (SELECT fos, page_span, row_number() OVER (PARTITION BY fos, id, page_span) AS copy_number FROM flat_rows)
GROUP BY fos
