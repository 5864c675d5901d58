-- The date_added text with the most rows under each profile.
WITH ws AS (
  -- Whitespace stripped from values: U+0009-000D, 001C-0020, 0085, 00A0,
  -- 1680, 2000-200A, 2028, 2029, 202F, 205F, 3000.
  SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w
),
typed AS (
  SELECT date_added AS key, count(*) AS count FROM titles
  WHERE date_added IS NOT NULL AND date_added <> ''
  GROUP BY date_added
),
lenient AS (
  SELECT k AS key, count(*) AS count
  FROM (SELECT trim(date_added, ws.w) AS k FROM titles, ws)
  WHERE k IS NOT NULL AND k <> '' AND lower(k) <> 'unknown'
  GROUP BY k
),
ranked AS (
  SELECT 'typed' AS profile, key, count, row_number() OVER (ORDER BY count DESC, key) AS rank FROM typed
  UNION ALL
  SELECT 'lenient' AS profile, key, count, row_number() OVER (ORDER BY count DESC, key) AS rank FROM lenient
)
SELECT profile, key AS date_added, count AS additions FROM ranked WHERE rank = 1
