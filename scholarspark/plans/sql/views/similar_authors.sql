WITH t AS (
    SELECT *, count(*) OVER (PARTITION BY author) AS n
    FROM (SELECT DISTINCT author, keyword FROM flat_rows)
    QUALIFY n >= 10)
SELECT a.author AS author_a, b.author AS author_b, count(*) / (a.n + b.n - count(*)) AS jaccard
FROM t a JOIN t b ON a.keyword = b.keyword AND a.author < b.author
GROUP BY a.author, b.author, a.n, b.n
HAVING 5 * count(*) >= 3 * (a.n + b.n - count(*))
