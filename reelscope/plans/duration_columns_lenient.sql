-- Lenient minutes and seasons of every titles row.
WITH ws AS (
  -- Whitespace stripped from values: U+0009-000D, 001C-0020, 0085, 00A0,
  -- 1680, 2000-200A, 2028, 2029, 202F, 205F, 3000.
  SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w
),
m AS (
  SELECT t.*,
    CASE WHEN d IS NULL OR d = '' OR d = 'unknown' THEN NULL
         WHEN contains(d, 'min') THEN
           CASE WHEN regexp_full_match(trim(replace(d, 'min', ''), w), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(replace(d, 'min', ''), w) AS BIGINT) END
         ELSE CAST(0 AS BIGINT) END AS minutes,
    CASE WHEN d IS NULL OR d = '' OR d = 'unknown' THEN NULL
         WHEN contains(d, 'min') THEN CAST(0 AS BIGINT)
         WHEN contains(d, 'season') THEN
           CASE WHEN regexp_full_match(trim(replace(replace(d, 'seasons', ''), 'season', ''), w), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(replace(replace(d, 'seasons', ''), 'season', ''), w) AS BIGINT) END
         ELSE CAST(0 AS BIGINT) END AS seasons
  FROM (SELECT titles.*, lower(trim(duration, ws.w)) AS d, ws.w FROM titles, ws) t
)
SELECT show_id, timezone('UTC', ingested_at) AS ingested_at, duration, minutes, seasons FROM m
