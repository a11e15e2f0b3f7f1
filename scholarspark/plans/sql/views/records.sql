SELECT *,
    CASE WHEN regexp_full_match(page_start, '[0-9]{1,9}') AND regexp_full_match(page_end, '[0-9]{1,9}')
         THEN TRY_CAST(page_end AS BIGINT) - TRY_CAST(page_start AS BIGINT) END AS page_span
FROM (SELECT * FROM catalog_records UNION ALL BY NAME SELECT * FROM harvest_records)
