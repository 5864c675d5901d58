-- Report-field candidates of every export line without 'unknown'
-- placeholders (release years drop only the exact 'Unknown').
WITH ws AS (
  -- Whitespace stripped from values: U+0009-000D, 001C-0020, 0085, 00A0,
  -- 1680, 2000-200A, 2028, 2029, 202F, 205F, 3000.
  SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w
),
split AS (
  SELECT catalog_lines.*,
         list_transform(
           regexp_extract_all(
             CASE WHEN (strlen(value) - strlen(replace(value, '"', ''))) % 2 = 1 THEN value || '"' ELSE value END || ',',
             '((?:[^,"]|"[^"]*")*),', 1),
           lambda f: trim(replace(f, '"', ''), ws.w)) AS fields
  FROM catalog_lines, ws
),
projected AS (
  SELECT line_id,
         coalesce(nullif(fields[2], ''), 'Unknown') AS type,
         coalesce(nullif(fields[4], ''), 'Unknown') AS director,
         coalesce(nullif(fields[6], ''), 'Unknown') AS country,
         coalesce(nullif(fields[7], ''), 'Unknown') AS date_added,
         coalesce(nullif(fields[8], ''), 'Unknown') AS release_year,
         coalesce(nullif(fields[10], ''), 'Unknown') AS duration
  FROM split
),
long AS (
  SELECT line_id, 'type' AS dimension, type AS value FROM projected
  UNION ALL SELECT line_id, 'director', director FROM projected
  UNION ALL SELECT line_id, 'country', country FROM projected
  UNION ALL SELECT line_id, 'date_added', date_added FROM projected
  UNION ALL SELECT line_id, 'release_year', release_year FROM projected
  UNION ALL SELECT line_id, 'duration', duration FROM projected
)
SELECT line_id, dimension, value
FROM long
WHERE NOT (CASE WHEN dimension = 'release_year' THEN value = 'Unknown' ELSE lower(value) = 'unknown' END)
