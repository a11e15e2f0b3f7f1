SELECT a.id, a.keyword AS src, b.keyword AS dst
FROM paper_keywords a JOIN paper_keywords b ON a.id = b.id AND a.keyword <> b.keyword
