-- The lenient catalog report of the export lines: lenient split, header
-- lines dropped, fields by position with 'Unknown' defaults, 'unknown' keys
-- dropped (years: only 'Unknown'), top 5/5/40/1/2, means over all records.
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
records AS (
  SELECT
    coalesce(nullif(fields[2], ''), 'Unknown') AS type,
    coalesce(nullif(fields[4], ''), 'Unknown') AS director,
    coalesce(nullif(fields[6], ''), 'Unknown') AS country,
    coalesce(nullif(fields[7], ''), 'Unknown') AS date_added,
    coalesce(nullif(fields[8], ''), 'Unknown') AS release_year,
    lower(coalesce(nullif(fields[10], ''), 'Unknown')) AS d
  FROM split
  WHERE fields[1] <> 'show_id'
),
dims AS (
  SELECT 'country' AS dimension, country AS key FROM records WHERE lower(country) <> 'unknown'
  UNION ALL SELECT 'director', director FROM records WHERE lower(director) <> 'unknown'
  UNION ALL SELECT 'release_year', release_year FROM records WHERE release_year <> 'Unknown'
  UNION ALL SELECT 'date_added', date_added FROM records WHERE lower(date_added) <> 'unknown'
  UNION ALL SELECT 'type', type FROM records WHERE lower(type) <> 'unknown'
),
ranked AS (
  SELECT dimension, key, count, row_number() OVER (PARTITION BY dimension ORDER BY count DESC, key) AS rank
  FROM (SELECT dimension, key, count(*) AS count FROM dims GROUP BY dimension, key)
),
entries AS (
  SELECT
    map_from_entries(coalesce(list(struct_pack(key := key, value := count) ORDER BY rank) FILTER (WHERE dimension = 'country' AND rank <= 5), [])) AS top_countries,
    map_from_entries(coalesce(list(struct_pack(key := key, value := count) ORDER BY rank) FILTER (WHERE dimension = 'director' AND rank <= 5), [])) AS top_directors,
    max(key) FILTER (WHERE dimension = 'date_added' AND rank = 1) AS day_with_more_additions,
    map_from_entries(coalesce(list(struct_pack(key := key, value := count) ORDER BY rank) FILTER (WHERE dimension = 'type' AND rank <= 2), [])) AS total_types,
    map_from_entries(coalesce(list(struct_pack(key := key, value := count) ORDER BY rank) FILTER (WHERE dimension = 'release_year' AND rank <= 40), [])) AS releases
  FROM ranked
),
m AS (
  SELECT
    CASE WHEN d = 'unknown' THEN NULL
         WHEN contains(d, 'min') THEN
           CASE WHEN regexp_full_match(trim(replace(d, 'min', ''), ws.w), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(replace(d, 'min', ''), ws.w) AS BIGINT) END
         ELSE 0 END AS minutes,
    CASE WHEN d = 'unknown' THEN NULL
         WHEN contains(d, 'min') THEN 0
         WHEN contains(d, 'season') THEN
           CASE WHEN regexp_full_match(trim(replace(replace(d, 'seasons', ''), 'season', ''), ws.w), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(replace(replace(d, 'seasons', ''), 'season', ''), ws.w) AS BIGINT) END
         ELSE 0 END AS seasons
  FROM records, ws
),
measures AS (
  SELECT
    CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(coalesce(sum(minutes), 0) AS DOUBLE) / count(*) END AS duration,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(coalesce(sum(seasons), 0) AS DOUBLE) / count(*) END AS seasons,
    count(*) AS total
  FROM m
)
SELECT e.top_countries, e.top_directors, e.day_with_more_additions, e.total_types, e.releases,
       struct_pack(duration := ms.duration, seasons := ms.seasons) AS means, ms.total
FROM entries e, measures ms
