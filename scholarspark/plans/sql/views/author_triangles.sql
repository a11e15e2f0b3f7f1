SELECT author, degree, coalesce(n, 0) AS n_triangles
FROM (SELECT src AS author, count(*) AS degree FROM coauthors GROUP BY src)
LEFT JOIN (
    SELECT a.src AS author, count(*) AS n
    FROM coauthors a
    JOIN coauthors b ON a.src = b.src AND a.dst < b.dst
    JOIN coauthors c ON c.src = a.dst AND c.dst = b.dst
    GROUP BY a.src) USING (author)
