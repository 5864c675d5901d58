-- Typed duration means: each measure averaged over the rows carrying it.
WITH m AS (
  SELECT
    CASE WHEN suffix(duration, 'min')
              AND regexp_full_match(split_part(duration, ' ', 1), '[+-]?[0-9]+(\.[0-9]*)?')
         THEN TRY_CAST(regexp_extract(split_part(duration, ' ', 1), '^[+-]?[0-9]+') AS INTEGER) END AS minutes,
    CASE WHEN (suffix(duration, 'Season') OR suffix(duration, 'Seasons'))
              AND regexp_full_match(split_part(duration, ' ', 1), '[+-]?[0-9]+(\.[0-9]*)?')
         THEN TRY_CAST(regexp_extract(split_part(duration, ' ', 1), '^[+-]?[0-9]+') AS INTEGER) END AS seasons
  FROM titles
)
SELECT
  CASE WHEN count(minutes) = 0 THEN 0.0 ELSE CAST(sum(minutes) AS DOUBLE) / count(minutes) END AS duration,
  CASE WHEN count(seasons) = 0 THEN 0.0 ELSE CAST(sum(seasons) AS DOUBLE) / count(seasons) END AS seasons
FROM m
