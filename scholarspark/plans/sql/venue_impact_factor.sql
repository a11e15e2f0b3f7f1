WITH papers AS (
    SELECT id, min(year) AS year, min(venue) AS venue FROM catalog_papers WHERE id IS NOT NULL GROUP BY id),
items AS (SELECT id, venue, unnest([year + 1, year + 2]) AS year FROM papers),
made AS (SELECT ref, year FROM citations JOIN papers USING (id))
SELECT venue, i.year, count(DISTINCT id) AS n_items, count(ref) AS n_citations,
    count(ref) / count(DISTINCT id) AS impact_factor
FROM items i LEFT JOIN made m ON m.ref = i.id AND m.year = i.year
WHERE venue IS NOT NULL AND i.year IS NOT NULL
GROUP BY venue, i.year
