WITH RECURSIVE t AS MATERIALIZED (SELECT DISTINCT fos, id, author FROM catalog_flat),
shares AS MATERIALIZED (
    SELECT a.fos, a.author AS src, b.author AS dst,
        count(*) / sum(count(*)) OVER (PARTITION BY a.fos, a.author) AS share
    FROM t a JOIN t b ON a.fos = b.fos AND a.id = b.id AND a.author <> b.author
    GROUP BY a.fos, a.author, b.author),
steps(step, fos, author, pagerank) AS (
    SELECT DISTINCT 0, fos, src, 1::DOUBLE FROM shares
    UNION ALL
    SELECT step + 1, s.fos, dst, 0.15 + 0.85 * sum(pagerank * share)
    FROM steps r JOIN shares s ON r.fos = s.fos AND r.author = s.src
    WHERE step < 10
    GROUP BY step, s.fos, dst)
SELECT fos, author, pagerank FROM steps WHERE step = 10
