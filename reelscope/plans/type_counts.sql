-- Titles per allowed type, exact text; absent types have no row.
SELECT type, count(*) AS count
FROM titles
WHERE type IN ('Movie', 'TV Show')
GROUP BY type
