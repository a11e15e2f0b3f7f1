SELECT DISTINCT id, keyword FROM flat_rows
