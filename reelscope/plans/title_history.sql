-- Every version of each title: arrivals in order, of which those with the same
-- content as the one before continue a version.
WITH arrival AS (
  SELECT * FROM titles
  QUALIFY row_number() OVER (
    PARTITION BY show_id, ingested_at
    ORDER BY source_file DESC, type DESC NULLS LAST, title DESC NULLS LAST, director DESC NULLS LAST,
             credits DESC NULLS LAST, country DESC NULLS LAST, date_added DESC NULLS LAST,
             release_year DESC NULLS LAST, rating DESC NULLS LAST, duration DESC NULLS LAST) = 1
),
compared AS (
  SELECT *, row(type, title, director, credits, country, date_added, release_year, rating, duration) AS content,
         lag(content) OVER w AS before, row_number() OVER w AS place
  FROM arrival
  WINDOW w AS (PARTITION BY show_id ORDER BY ingested_at)
)
SELECT show_id,
       CAST(row_number() OVER v AS INTEGER) AS version,
       timezone('UTC', ingested_at) AS valid_from,
       timezone('UTC', lead(ingested_at) OVER v) AS valid_to,
       type, title, director, credits, country, date_added, release_year, rating, duration, source_file
FROM compared
WHERE place = 1 OR content IS DISTINCT FROM before
WINDOW v AS (PARTITION BY show_id ORDER BY ingested_at)
