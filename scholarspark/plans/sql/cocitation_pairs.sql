WITH t AS (SELECT *, count(*) OVER (PARTITION BY ref) AS n FROM citations)
SELECT a.ref AS id_a, b.ref AS id_b, count(*) AS n_together, count(*) / sqrt(a.n * b.n) AS cosine
FROM t a JOIN t b ON a.id = b.id AND a.ref < b.ref
GROUP BY a.ref, b.ref, a.n, b.n
HAVING count(*) >= 2
