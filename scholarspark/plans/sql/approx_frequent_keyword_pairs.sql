SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS n_papers
FROM paper_keywords a JOIN paper_keywords b ON a.id = b.id AND a.keyword < b.keyword
GROUP BY ALL
HAVING count(*) * 1000 > (SELECT count(DISTINCT id) FROM records)
