WITH t AS (SELECT DISTINCT id, author, fos FROM catalog_flat)
SELECT a.id, a.author AS src, b.author AS dst, a.fos AS relationship
FROM t a JOIN t b ON a.id = b.id AND a.author <> b.author
