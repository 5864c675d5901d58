-- Genres by number of titles, each title in its latest version and each genre
-- once per title.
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
measured AS (
  SELECT show_id, type,
         CASE WHEN suffix(duration, 'min') AND regexp_full_match(split_part(duration, ' ', 1), '[+-]?[0-9]+(\.[0-9]*)?')
            THEN TRY_CAST(regexp_extract(split_part(duration, ' ', 1), '^[+-]?[0-9]+') AS INTEGER) END AS minutes,
         CASE WHEN (suffix(duration, 'Season') OR suffix(duration, 'Seasons'))
                 AND regexp_full_match(split_part(duration, ' ', 1), '[+-]?[0-9]+(\.[0-9]*)?')
            THEN TRY_CAST(regexp_extract(split_part(duration, ' ', 1), '^[+-]?[0-9]+') AS INTEGER) END AS seasons
  FROM latest
),
names AS (
  SELECT show_id, unnest(string_split(genres, ',')) AS name FROM title_details
),
named AS (
  SELECT DISTINCT show_id, trim(name, ws.w) AS genre FROM names, ws WHERE trim(name, ws.w) <> ''
)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, genre) AS INTEGER) AS rank,
       genre,
       count(*) AS titles,
       count(*) FILTER (WHERE type = 'Movie') AS movies,
       count(*) FILTER (WHERE type = 'TV Show') AS shows,
       coalesce(avg(minutes), 0.0) AS duration,
       coalesce(avg(seasons), 0.0) AS seasons
FROM named JOIN measured USING (show_id)
GROUP BY genre
