-- Titles added in each calendar month from the first to the last, with the size
-- reached; titles without a readable date form one more row.
WITH ws AS (
  -- Whitespace stripped from values: U+0009-000D, 001C-0020, 0085, 00A0,
  -- 1680, 2000-200A, 2028, 2029, 202F, 205F, 3000.
  SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w
),
latest AS (
  SELECT * FROM titles
  QUALIFY row_number() OVER (
    PARTITION BY show_id
    ORDER BY ingested_at DESC, source_file DESC, type DESC NULLS LAST, title DESC NULLS LAST,
             director DESC NULLS LAST, credits DESC NULLS LAST, country DESC NULLS LAST,
             date_added DESC NULLS LAST, release_year DESC NULLS LAST, rating DESC NULLS LAST,
             duration DESC NULLS LAST) = 1
),
texts AS (
  SELECT type, trim(date_added, ws.w) AS s FROM latest, ws
),
dated AS (
  SELECT type, date_trunc('month',
    CASE WHEN regexp_full_match(s, '[A-Za-z]+ [0-9]{1,2}, [0-9]{4}') THEN CAST(try_strptime(s, '%B %d, %Y') AS DATE)
         WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(s, '%Y-%m-%d') AS DATE)
    END) AS month
  FROM texts
),
months AS (
  SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM dated
)
SELECT CAST(m.month AS DATE) AS month,
       count(d.month) AS added,
       count(*) FILTER (WHERE d.type = 'Movie') AS movies,
       count(*) FILTER (WHERE d.type = 'TV Show') AS shows,
       (SELECT count(*) FROM dated e WHERE e.month <= m.month) AS catalog_size
FROM months m LEFT JOIN dated d ON d.month = m.month
GROUP BY m.month
UNION ALL
SELECT NULL, count(*), count(*) FILTER (WHERE type = 'Movie'), count(*) FILTER (WHERE type = 'TV Show'),
       (SELECT count(*) FROM dated)
FROM dated WHERE month IS NULL
HAVING count(*) > 0
