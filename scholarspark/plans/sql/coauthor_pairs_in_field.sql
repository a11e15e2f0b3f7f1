WITH t AS (SELECT DISTINCT id, author FROM catalog_flat WHERE fos = 'Computer Science')
SELECT a.id, a.author AS src, b.author AS dst FROM t a JOIN t b ON a.id = b.id AND a.author <> b.author
