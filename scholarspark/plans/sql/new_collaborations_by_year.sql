WITH active AS (
    SELECT year, year = min(year) OVER (PARTITION BY a.author, b.author) AS is_new
    FROM bylines a JOIN bylines b USING (id, year)
    WHERE a.author < b.author
    GROUP BY a.author, b.author, year)
SELECT year, n_pairs, n_new, n_pairs - n_new AS n_repeated,
    (sum(n_new) OVER (ORDER BY year))::BIGINT AS network_pairs
FROM (SELECT year, count(*) AS n_pairs, count(*) FILTER (WHERE is_new) AS n_new FROM active GROUP BY year)
