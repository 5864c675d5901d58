-- Typed and lenient report entries of the titles side by side, one row per
-- (metric, key) present on either side.
WITH ws AS (
  -- Whitespace stripped from values: U+0009-000D, 001C-0020, 0085, 00A0,
  -- 1680, 2000-200A, 2028, 2029, 202F, 205F, 3000.
  SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w
),
t AS (
  SELECT titles.*,
         trim(type, ws.w) AS l_type, trim(director, ws.w) AS l_director, trim(country, ws.w) AS l_country,
         trim(date_added, ws.w) AS l_date_added, trim(release_year, ws.w) AS l_release_year,
         lower(trim(duration, ws.w)) AS d, ws.w
  FROM titles, ws
),
dims AS (
  SELECT 'typed' AS profile, 'top_countries' AS metric, country AS key FROM t WHERE country IS NOT NULL AND country <> ''
  UNION ALL SELECT 'typed', 'top_directors', director FROM t WHERE director IS NOT NULL AND director <> ''
  UNION ALL SELECT 'typed', 'releases', release_year FROM t WHERE release_year IS NOT NULL AND release_year <> ''
  UNION ALL SELECT 'typed', 'day_with_more_additions', date_added FROM t WHERE date_added IS NOT NULL AND date_added <> ''
  UNION ALL SELECT 'typed', 'total_types', type FROM t WHERE type IN ('Movie', 'TV Show')
  UNION ALL SELECT 'lenient', 'top_countries', l_country FROM t WHERE l_country <> '' AND lower(l_country) <> 'unknown'
  UNION ALL SELECT 'lenient', 'top_directors', l_director FROM t WHERE l_director <> '' AND lower(l_director) <> 'unknown'
  UNION ALL SELECT 'lenient', 'releases', l_release_year FROM t WHERE l_release_year <> '' AND l_release_year <> 'Unknown'
  UNION ALL SELECT 'lenient', 'day_with_more_additions', l_date_added FROM t WHERE l_date_added <> '' AND lower(l_date_added) <> 'unknown'
  UNION ALL SELECT 'lenient', 'total_types', l_type FROM t WHERE l_type <> '' AND lower(l_type) <> 'unknown'
),
ranked AS (
  SELECT profile, metric, key, count,
         row_number() OVER (PARTITION BY profile, metric ORDER BY count DESC, key) AS rank
  FROM (SELECT profile, metric, key, count(*) AS count FROM dims GROUP BY profile, metric, key)
),
entries AS (
  SELECT profile, metric, key, CAST(count AS DOUBLE) AS value
  FROM ranked
  WHERE rank <= CASE
    WHEN metric IN ('top_countries', 'top_directors') THEN 5
    WHEN metric = 'releases' THEN CASE WHEN profile = 'typed' THEN 50 ELSE 40 END
    WHEN metric = 'day_with_more_additions' THEN 1
    ELSE 2 END
),
m AS (
  SELECT
    CASE WHEN suffix(duration, 'min')
              AND regexp_full_match(split_part(duration, ' ', 1), '[+-]?[0-9]+(\.[0-9]*)?')
         THEN TRY_CAST(regexp_extract(split_part(duration, ' ', 1), '^[+-]?[0-9]+') AS INTEGER) END AS t_minutes,
    CASE WHEN (suffix(duration, 'Season') OR suffix(duration, 'Seasons'))
              AND regexp_full_match(split_part(duration, ' ', 1), '[+-]?[0-9]+(\.[0-9]*)?')
         THEN TRY_CAST(regexp_extract(split_part(duration, ' ', 1), '^[+-]?[0-9]+') AS INTEGER) END AS t_seasons,
    CASE WHEN d IS NULL OR d = '' OR d = 'unknown' THEN NULL
         WHEN contains(d, 'min') THEN
           CASE WHEN regexp_full_match(trim(replace(d, 'min', ''), w), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(replace(d, 'min', ''), w) AS BIGINT) END
         ELSE 0 END AS l_minutes,
    CASE WHEN d IS NULL OR d = '' OR d = 'unknown' THEN NULL
         WHEN contains(d, 'min') THEN 0
         WHEN contains(d, 'season') THEN
           CASE WHEN regexp_full_match(trim(replace(replace(d, 'seasons', ''), 'season', ''), w), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(replace(replace(d, 'seasons', ''), 'season', ''), w) AS BIGINT) END
         ELSE 0 END AS l_seasons
  FROM t
),
means AS (
  SELECT
    CASE WHEN count(t_minutes) = 0 THEN 0.0 ELSE CAST(sum(t_minutes) AS DOUBLE) / count(t_minutes) END AS t_duration,
    CASE WHEN count(t_seasons) = 0 THEN 0.0 ELSE CAST(sum(t_seasons) AS DOUBLE) / count(t_seasons) END AS t_seasons,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(coalesce(sum(l_minutes), 0) AS DOUBLE) / count(*) END AS l_duration,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(coalesce(sum(l_seasons), 0) AS DOUBLE) / count(*) END AS l_seasons
  FROM m
),
all_entries AS (
  SELECT * FROM entries
  UNION ALL SELECT 'typed', 'means', 'duration', t_duration FROM means
  UNION ALL SELECT 'typed', 'means', 'seasons', t_seasons FROM means
  UNION ALL SELECT 'lenient', 'means', 'duration', l_duration FROM means
  UNION ALL SELECT 'lenient', 'means', 'seasons', l_seasons FROM means
)
SELECT metric, key,
       max(value) FILTER (WHERE profile = 'typed') AS typed_value,
       max(value) FILTER (WHERE profile = 'lenient') AS lenient_value
FROM all_entries
GROUP BY metric, key
