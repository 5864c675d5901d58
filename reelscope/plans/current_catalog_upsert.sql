-- The latest version of every show_id: greatest ingested_at, then greatest
-- source_file, then the remaining columns in order (NULL lowest).
SELECT show_id, type, title, director, credits, country, date_added, release_year, rating, duration,
       source_file, timezone('UTC', ingested_at) AS ingested_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY show_id
    ORDER BY ingested_at DESC, source_file DESC, type DESC NULLS LAST, title DESC NULLS LAST,
             director DESC NULLS LAST, credits DESC NULLS LAST, country DESC NULLS LAST,
             date_added DESC NULLS LAST, release_year DESC NULLS LAST, rating DESC NULLS LAST,
             duration DESC NULLS LAST) AS rn
  FROM titles
)
WHERE rn = 1
