WITH t AS (SELECT *, count(*) OVER (PARTITION BY keyword) AS n FROM paper_keywords)
SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS n_both,
    count(*) * (SELECT count(DISTINCT id) FROM records) / (a.n * b.n) AS lift,
    count(*) / (a.n + b.n - count(*)) AS jaccard
FROM t a JOIN t b ON a.id = b.id AND a.keyword < b.keyword
GROUP BY a.keyword, b.keyword, a.n, b.n
HAVING count(*) >= 2
