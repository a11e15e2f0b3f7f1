WITH t AS (SELECT *, count(*) OVER (PARTITION BY id) AS n FROM listed_ids)
SELECT a.id AS id_a, b.id AS id_b, count(*) AS n_shared, count(*) / (a.n + b.n - count(*)) AS jaccard
FROM t a JOIN t b ON a.ref = b.ref AND a.id < b.id
GROUP BY a.id, b.id, a.n, b.n
HAVING count(*) >= 3
