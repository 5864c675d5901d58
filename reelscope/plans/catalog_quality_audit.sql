-- Per titles column: rows, NULLs, blank values, 'unknown' sentinels and
-- padded values.
WITH ws AS (
  -- Whitespace stripped from values: U+0009-000D, 001C-0020, 0085, 00A0,
  -- 1680, 2000-200A, 2028, 2029, 202F, 205F, 3000.
  SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w
),
long AS (
  SELECT 'type' AS column_name, type AS v FROM titles
  UNION ALL SELECT 'title', title FROM titles
  UNION ALL SELECT 'director', director FROM titles
  UNION ALL SELECT 'credits', credits FROM titles
  UNION ALL SELECT 'country', country FROM titles
  UNION ALL SELECT 'date_added', date_added FROM titles
  UNION ALL SELECT 'release_year', release_year FROM titles
  UNION ALL SELECT 'rating', rating FROM titles
  UNION ALL SELECT 'duration', duration FROM titles
)
SELECT
  column_name,
  count(*) AS rows,
  count(*) FILTER (WHERE v IS NULL) AS nulls,
  count(*) FILTER (WHERE trim(v, ws.w) = '') AS empties,
  count(*) FILTER (WHERE lower(trim(v, ws.w)) = 'unknown') AS sentinels,
  count(*) FILTER (WHERE trim(v, ws.w) <> '' AND trim(v, ws.w) <> v) AS padded
FROM long, ws
GROUP BY column_name
