WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, source, string_split(text, chr(10)) AS lines FROM documents),
placed AS (
    SELECT row_id, source, position, line, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS trimmed
    FROM (SELECT row_id, source, generate_subscripts(lines, 1) AS position, unnest(lines) AS line FROM numbered)),
boilerplate AS (
    SELECT trimmed FROM (SELECT DISTINCT trimmed, source FROM placed WHERE trimmed <> '')
    GROUP BY trimmed HAVING count(*) >= 10),
staying AS (
    SELECT row_id, string_agg(line, chr(10) ORDER BY position) AS text, count(*) AS n_staying
    FROM placed ANTI JOIN boilerplate USING (trimmed) GROUP BY row_id)
SELECT doc_id, CASE WHEN lines IS NOT NULL THEN coalesce(text, '') END AS text,
       coalesce(len(lines), 0) AS n_lines, coalesce(len(lines), 0) - coalesce(n_staying, 0) AS n_removed
FROM numbered LEFT JOIN staying USING (row_id)
