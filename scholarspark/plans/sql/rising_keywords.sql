WITH t AS (SELECT keyword, year, count(DISTINCT id) AS n_papers FROM flat_rows GROUP BY ALL),
compared AS (
    SELECT t.year, t.keyword, t.n_papers, coalesce(sum(p.n_papers), 0)::BIGINT AS n_before
    FROM t LEFT JOIN t p ON p.keyword = t.keyword AND p.year BETWEEN t.year - 3 AND t.year - 1
    GROUP BY ALL)
SELECT year,
    (row_number() OVER (PARTITION BY year ORDER BY rise DESC, n_papers DESC, keyword))::INTEGER AS "position",
    keyword, n_papers, n_before, rise
FROM (SELECT *, n_papers / (1 + n_before) AS rise FROM compared)
QUALIFY "position" <= 10
