SELECT * FROM flat_rows WHERE source = 'catalog'
