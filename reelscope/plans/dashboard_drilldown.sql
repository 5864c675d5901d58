-- Headline cards for every set of filters and every combination of their values.
WITH measured AS (
  SELECT CASE WHEN type IN ('Movie', 'TV Show') THEN type END AS type,
         nullif(country, '') AS country,
         nullif(release_year, '') AS release_year,
         nullif(date_added, '') AS day,
         CASE WHEN suffix(duration, 'min') AND regexp_full_match(split_part(duration, ' ', 1), '[+-]?[0-9]+(\.[0-9]*)?')
            THEN TRY_CAST(regexp_extract(split_part(duration, ' ', 1), '^[+-]?[0-9]+') AS INTEGER) END AS minutes,
         CASE WHEN (suffix(duration, 'Season') OR suffix(duration, 'Seasons'))
                 AND regexp_full_match(split_part(duration, ' ', 1), '[+-]?[0-9]+(\.[0-9]*)?')
            THEN TRY_CAST(regexp_extract(split_part(duration, ' ', 1), '^[+-]?[0-9]+') AS INTEGER) END AS seasons
  FROM titles
),
filters AS (
  SELECT a.x AS by_type, b.x AS by_country, c.x AS by_year
  FROM (VALUES (true), (false)) a(x), (VALUES (true), (false)) b(x), (VALUES (true), (false)) c(x)
),
chosen AS (
  SELECT by_type, by_country, by_year,
         CASE WHEN by_type THEN type END AS type,
         CASE WHEN by_country THEN country END AS country,
         CASE WHEN by_year THEN release_year END AS release_year,
         day, minutes, seasons
  FROM measured, filters
  WHERE (NOT by_type OR type IS NOT NULL) AND (NOT by_country OR country IS NOT NULL)
    AND (NOT by_year OR release_year IS NOT NULL)
),
days AS (
  SELECT by_type, by_country, by_year, type, country, release_year, day
  FROM chosen
  WHERE day IS NOT NULL
  GROUP BY by_type, by_country, by_year, type, country, release_year, day
  QUALIFY row_number() OVER (
    PARTITION BY by_type, by_country, by_year, type, country, release_year ORDER BY count(*) DESC, day) = 1
)
SELECT c.type, c.country, c.release_year,
       count(*) AS total,
       any_value(d.day) AS day_with_more_additions,
       coalesce(avg(c.minutes), 0.0) AS duration,
       coalesce(avg(c.seasons), 0.0) AS seasons
FROM chosen c LEFT JOIN days d
  ON c.by_type = d.by_type AND c.by_country = d.by_country AND c.by_year = d.by_year
 AND c.type IS NOT DISTINCT FROM d.type AND c.country IS NOT DISTINCT FROM d.country
 AND c.release_year IS NOT DISTINCT FROM d.release_year
GROUP BY c.by_type, c.by_country, c.by_year, c.type, c.country, c.release_year
