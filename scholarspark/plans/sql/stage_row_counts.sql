SELECT 'catalog_raw' AS stage, count(*) AS n_rows FROM catalog_papers
UNION ALL SELECT 'harvest_raw', count(*) FROM harvest_papers
UNION ALL SELECT 'catalog_flat', count(*) FROM flat_rows WHERE source = 'catalog'
UNION ALL SELECT 'harvest_flat', count(*) FROM flat_rows WHERE source = 'harvest'
UNION ALL SELECT 'unified', count(*) FROM flat_rows
