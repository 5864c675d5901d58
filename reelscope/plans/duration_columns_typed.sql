-- Typed minutes and seasons of every titles row.
SELECT
  show_id,
  timezone('UTC', ingested_at) AS ingested_at,
  duration,
  CASE WHEN suffix(duration, 'min')
            AND regexp_full_match(split_part(duration, ' ', 1), '[+-]?[0-9]+(\.[0-9]*)?')
       THEN TRY_CAST(regexp_extract(split_part(duration, ' ', 1), '^[+-]?[0-9]+') AS INTEGER) END AS minutes,
  CASE WHEN (suffix(duration, 'Season') OR suffix(duration, 'Seasons'))
            AND regexp_full_match(split_part(duration, ' ', 1), '[+-]?[0-9]+(\.[0-9]*)?')
       THEN TRY_CAST(regexp_extract(split_part(duration, ' ', 1), '^[+-]?[0-9]+') AS INTEGER) END AS seasons
FROM titles
