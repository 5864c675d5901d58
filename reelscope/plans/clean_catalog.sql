-- One cleaned, typed row per title, from its latest version.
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
stripped AS (
  SELECT show_id, trim(title, ws.w) AS title, trim(type, ws.w) AS type, trim(date_added, ws.w) AS added,
         trim(release_year, ws.w) AS year, trim(rating, ws.w) AS rating, trim(duration, ws.w) AS duration,
         list_transform(string_split(coalesce(director, ''), ','), lambda x: trim(x, ws.w)) AS directors,
         list_transform(string_split(coalesce(credits, ''), ','), lambda x: trim(x, ws.w)) AS credits,
         list_transform(string_split(coalesce(country, ''), ','), lambda x: trim(x, ws.w)) AS countries
  FROM latest, ws
),
known AS (
  SELECT * REPLACE (
    nullif(title, '') AS title,
    CASE WHEN lower(type) NOT IN ('', 'unknown') THEN type END AS type,
    CASE WHEN lower(rating) NOT IN ('', 'unknown') THEN rating END AS rating,
    CASE WHEN lower(duration) NOT IN ('', 'unknown') THEN duration END AS duration,
    list_filter(directors, lambda x, i: lower(x) NOT IN ('', 'unknown') AND list_position(directors, x) = i) AS directors,
    list_filter(credits, lambda x, i: lower(x) NOT IN ('', 'unknown') AND list_position(credits, x) = i) AS credits,
    list_filter(countries, lambda x, i: lower(x) NOT IN ('', 'unknown') AND list_position(countries, x) = i) AS countries)
  FROM stripped
),
moved AS (
  SELECT *, duration IS NULL AND regexp_full_match(lower(rating),
    '(([0-9]+ *h *)?[0-9]+(\.[0-9]+)? *mins?)|([0-9]+ *(seasons?|series|temporadas?))') AS shifted,
    lower(CASE WHEN shifted THEN rating ELSE duration END) AS d
  FROM known
),
genres AS (
  SELECT show_id, list_sort(list(DISTINCT genre)) AS genres
  FROM (SELECT show_id, trim(unnest(string_split(genres, ',')), (SELECT w FROM ws)) AS genre FROM title_details)
  WHERE genre <> '' GROUP BY show_id
)
SELECT m.show_id,
       CASE lower(type) WHEN 'movie' THEN 'Movie' WHEN 'tv show' THEN 'TV Show' ELSE type END AS type,
       title, directors, credits, countries, coalesce(g.genres, []) AS genres,
       CASE WHEN regexp_full_match(added, '[A-Za-z]+ [0-9]{1,2}, [0-9]{4}') THEN CAST(try_strptime(added, '%B %d, %Y') AS DATE)
            WHEN regexp_full_match(added, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(added, '%Y-%m-%d') AS DATE)
       END AS date_added,
       CASE WHEN regexp_full_match(year, '[0-9]{4}(\.0)?') THEN CAST(year[1:4] AS INTEGER) END AS release_year,
       CASE WHEN shifted THEN NULL ELSE rating END AS rating,
       CASE WHEN regexp_full_match(d, '([0-9]+ *h *)?[0-9]+(\.[0-9]+)? *mins?')
            THEN TRY_CAST(coalesce(TRY_CAST(nullif(regexp_extract(d, '^([0-9]+) *h', 1), '') AS INTEGER), 0)::BIGINT * 60
                 + TRY_CAST(regexp_extract(d, '([0-9]+)(\.[0-9]+)? *mins?$', 1) AS INTEGER) AS INTEGER) END AS minutes,
       CASE WHEN regexp_full_match(d, '[0-9]+ *(seasons?|series|temporadas?)')
            THEN TRY_CAST(regexp_extract(d, '^[0-9]+') AS INTEGER) END AS seasons
FROM moved m LEFT JOIN genres g ON g.show_id = m.show_id
