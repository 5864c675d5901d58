-- The typed catalog report over all titles rows: top 5 countries and
-- directors, top 50 release years, busiest day, allowed type counts, means
-- over rows carrying each unit, and the row count.
WITH dims AS (
  SELECT 'country' AS dimension, country AS key FROM titles WHERE country IS NOT NULL AND country <> ''
  UNION ALL SELECT 'director', director FROM titles WHERE director IS NOT NULL AND director <> ''
  UNION ALL SELECT 'release_year', release_year FROM titles WHERE release_year IS NOT NULL AND release_year <> ''
  UNION ALL SELECT 'date_added', date_added FROM titles WHERE date_added IS NOT NULL AND date_added <> ''
  UNION ALL SELECT 'type', type FROM titles WHERE type IN ('Movie', 'TV Show')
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
    map_from_entries(coalesce(list(struct_pack(key := key, value := count) ORDER BY rank) FILTER (WHERE dimension = 'release_year' AND rank <= 50), [])) AS releases
  FROM ranked
),
m AS (
  SELECT
    CASE WHEN suffix(duration, 'min') THEN CASE WHEN regexp_full_match(split_part(duration, ' ', 1), '[+-]?[0-9]+(\.[0-9]*)?')
         THEN TRY_CAST(regexp_extract(split_part(duration, ' ', 1), '^[+-]?[0-9]+') AS INTEGER) END END AS minutes,
    CASE WHEN suffix(duration, 'Season') OR suffix(duration, 'Seasons') THEN CASE WHEN regexp_full_match(split_part(duration, ' ', 1), '[+-]?[0-9]+(\.[0-9]*)?')
         THEN TRY_CAST(regexp_extract(split_part(duration, ' ', 1), '^[+-]?[0-9]+') AS INTEGER) END END AS seasons
  FROM titles
),
measures AS (
  SELECT
    CASE WHEN count(minutes) = 0 THEN 0.0 ELSE CAST(sum(minutes) AS DOUBLE) / count(minutes) END AS duration,
    CASE WHEN count(seasons) = 0 THEN 0.0 ELSE CAST(sum(seasons) AS DOUBLE) / count(seasons) END AS seasons,
    count(*) AS total
  FROM m
)
SELECT e.top_countries, e.top_directors, e.day_with_more_additions, e.total_types, e.releases,
       struct_pack(duration := ms.duration, seasons := ms.seasons) AS means, ms.total
FROM entries e, measures ms
