-- Per landing file: rows, exact copies, rows whose content came earlier, and rows
-- that differ from an earlier row of the title in exactly one column.
WITH kinds AS (
  SELECT source_file, show_id, ingested_at, type, title, director, credits, country, date_added, release_year,
         rating, duration, count(*) AS copies
  FROM titles GROUP BY ALL
),
numbered AS (
  SELECT *, row_number() OVER () AS id FROM kinds
),
compared AS (
  SELECT a.id,
         min((a.type IS DISTINCT FROM b.type)::INT + (a.title IS DISTINCT FROM b.title)::INT
           + (a.director IS DISTINCT FROM b.director)::INT + (a.credits IS DISTINCT FROM b.credits)::INT
           + (a.country IS DISTINCT FROM b.country)::INT + (a.date_added IS DISTINCT FROM b.date_added)::INT
           + (a.release_year IS DISTINCT FROM b.release_year)::INT + (a.rating IS DISTINCT FROM b.rating)::INT
           + (a.duration IS DISTINCT FROM b.duration)::INT) AS differing
  FROM numbered a JOIN numbered b ON a.show_id = b.show_id AND b.ingested_at < a.ingested_at
  GROUP BY a.id
)
SELECT source_file,
       CAST(sum(copies) AS BIGINT) AS rows,
       CAST(sum(copies - 1) AS BIGINT) AS exact_copies,
       count(*) FILTER (WHERE differing = 0) AS redelivered,
       count(*) FILTER (WHERE differing = 1) AS corrected
FROM numbered LEFT JOIN compared USING (id)
GROUP BY source_file
