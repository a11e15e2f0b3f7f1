SELECT DISTINCT year AS id FROM records
