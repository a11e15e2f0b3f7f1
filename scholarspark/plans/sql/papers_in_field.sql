SELECT id, fos, count(*) AS n_rows FROM catalog_flat WHERE fos = 'Computer Science' GROUP BY id, fos
