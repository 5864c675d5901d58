-- Full typed frequency table of each report dimension: NULL and '' dropped,
-- every other value a key exactly as written.
SELECT dimension, value, count(*) AS count
FROM (
  SELECT 'type' AS dimension, type AS value FROM titles
  UNION ALL SELECT 'director', director FROM titles
  UNION ALL SELECT 'country', country FROM titles
  UNION ALL SELECT 'date_added', date_added FROM titles
  UNION ALL SELECT 'release_year', release_year FROM titles
)
WHERE value IS NOT NULL AND value <> ''
GROUP BY dimension, value
