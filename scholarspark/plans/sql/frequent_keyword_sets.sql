WITH RECURSIVE held(id, keywords) AS (
    SELECT id, [keyword] FROM paper_keywords
    UNION ALL
    SELECT id, list_append(keywords, keyword)
    FROM held JOIN paper_keywords USING (id)
    WHERE keyword > keywords[-1] AND len(keywords) < 4)
SELECT keywords, len(keywords)::INTEGER AS set_size, count(*) AS n_papers
FROM held
WHERE len(keywords) > 1
GROUP BY keywords
HAVING count(*) >= 3
