WITH RECURSIVE weights AS MATERIALIZED (SELECT src, dst, count(*) AS weight FROM author_field_links GROUP BY ALL),
steps(step, author, label) AS (
    SELECT DISTINCT 0, src, src FROM weights
    UNION ALL
    SELECT step + 1, dst, first(label ORDER BY votes DESC, label)
    FROM (SELECT step, dst, label, sum(weight) AS votes FROM steps JOIN weights ON author = src GROUP BY ALL)
    WHERE step < 5
    GROUP BY step, dst)
SELECT author, label FROM steps WHERE step = 5
