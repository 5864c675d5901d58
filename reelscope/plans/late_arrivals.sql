-- Per landing file: rows, rows with a readable date_added ('Month d, yyyy'
-- or 'yyyy-mm-dd'), rows landing more than 30 days after its midnight UTC,
-- and the largest lateness in whole days.
WITH ws AS (
  -- Whitespace stripped from values: U+0009-000D, 001C-0020, 0085, 00A0,
  -- 1680, 2000-200A, 2028, 2029, 202F, 205F, 3000.
  SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w
),
t AS (
  SELECT source_file, ingested_at, trim(date_added, ws.w) AS s FROM titles, ws
),
d AS (
  SELECT source_file, epoch(ingested_at) AS landed,
         CASE WHEN regexp_full_match(s, '[A-Za-z]+ [0-9]{1,2}, [0-9]{4}') THEN CAST(try_strptime(s, '%B %d, %Y') AS DATE)
              WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(s, '%Y-%m-%d') AS DATE)
         END AS added
  FROM t
),
e AS (
  SELECT source_file, landed, added, epoch(CAST(added AS TIMESTAMP)) AS midnight FROM d
)
SELECT source_file,
       count(*) AS rows,
       count(added) AS dated_rows,
       count(*) FILTER (WHERE landed > midnight + 30 * 86400) AS late_rows,
       CAST(max(floor((landed - midnight) / 86400)) AS BIGINT) AS max_days_late
FROM e
GROUP BY source_file
