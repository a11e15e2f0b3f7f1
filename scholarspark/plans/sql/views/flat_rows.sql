SELECT * EXCLUDE (authors), unnest(authors) AS author
FROM (
    SELECT * EXCLUDE (keywords), unnest(keywords) AS keyword
    FROM (SELECT * EXCLUDE (fos, abstract), unnest(coalesce(fos, [NULL])) AS fos FROM records))
